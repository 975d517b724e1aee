"""Small DataFrames with a source table's declared schema, built from dicts."""

from trailhead.sources.schemas import SCHEMAS


def frame(spark, table, rows):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows],
                                 schema)
