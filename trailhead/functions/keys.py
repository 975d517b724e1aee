"""Visitor keys from raw analytics hits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailhead.functions.dates import as_column
from trailhead.functions.text import trim_whitespace

_SIGNED_INT = r"^[+-]?[0-9]+$"


def visitor_key_from_id(visitor_id: str | Column) -> Column:
    """The visitor key a raw ``visitor_id`` spells, or null.

    The id is the decimal text of the key, sometimes padded with white space;
    anything that is not a base-10 signed 64-bit integer (``anonymous``, an
    out-of-range number) gives null.
    """
    trimmed = trim_whitespace(as_column(visitor_id))
    return F.when(trimmed.rlike(_SIGNED_INT), trimmed.try_cast("bigint"))
