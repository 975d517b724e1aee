"""Price type from the cents of a price."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailhead.functions.dates import as_column

# Price types named by the cents a price ends in, as printed with two decimals.
SALE = "Sale"                        # last digit 9
CLEARANCE = "Clearance"              # last two digits 93
SUPER_CLEARANCE = "Super Clearance"  # last two digits 83
OUTLET = "Outlet"                    # last two digits 73
REGULAR = "Regular"                  # anything else, a missing price included
PRICE_TYPES = (SALE, SUPER_CLEARANCE, CLEARANCE, REGULAR, OUTLET)


def price_type(price: str | Column) -> Column:
    """Price type of a ``DECIMAL(12,2)`` price.

    The cents are read with integer arithmetic, which equals reading the last
    two characters of the price printed with two decimals (``19.90`` is
    Regular, ``19.09`` Sale) and stays inside generated code.
    """
    cents = (F.abs(as_column(price).cast("decimal(12,2)")) * 100).cast("bigint") % 100
    return (F.when(cents % 10 == 9, F.lit(SALE))
            .when(cents == 93, F.lit(CLEARANCE))
            .when(cents == 83, F.lit(SUPER_CLEARANCE))
            .when(cents == 73, F.lit(OUTLET))
            .otherwise(F.lit(REGULAR)))
