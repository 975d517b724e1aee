"""Every job with reference SQL returns the same rows as that SQL.

Checked on the sf0.01 tables and on the small copy with nulls, repeated rows
and repeated keys.
"""

import pytest

from trailhead.plans import catalog
from trailhead.plans.oracles import reference_names, reference_sql

from compare import assert_same_rows, duckdb_rows
from conftest import sf_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql(spark, name, scale):
    root = sf_dir(scale)
    job = getattr(catalog, name)
    names, rows = duckdb_rows(root, reference_sql(name))
    assert_same_rows(job(spark, root), names, rows)
