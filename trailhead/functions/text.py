"""Column expressions over the packed clickstream strings.

``page_name`` is colon-separated (``nav_search:cat:<term>``) and
``product_list`` is comma-separated with each entry ``;<product id>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailhead.functions.dates import as_column

SEARCH_PAGE_PATTERNS = ("nav_search%", "user_search%")
CART_CLICK_PATTERN = "pdp_add to cart%"
CART_CLICK_PREFIX = "pdp_add to cart"


def like_any(column: str | Column, patterns: tuple[str, ...]) -> Column:
    """SQL ``LIKE`` against any of ``patterns`` (``_`` matches one character)."""
    c = as_column(column)
    cond = c.like(patterns[0])
    for pattern in patterns[1:]:
        cond = cond | c.like(pattern)
    return cond


def is_search_page(column: str | Column) -> Column:
    return like_any(column, SEARCH_PAGE_PATTERNS)


def page_name_term(column: str | Column = "page_name") -> Column:
    """Third ``:`` field of a page name ('' when it has fewer fields)."""
    return F.split_part(as_column(column), F.lit(":"), F.lit(3))


def strip_semicolons(column: str | Column) -> Column:
    return F.replace(as_column(column), F.lit(";"), F.lit(""))


def drop_first_char(column: str | Column) -> Column:
    """The text without its first character (cart click product lists)."""
    return F.substring(as_column(column), 2, 2147483647)


def entry_product(column: str | Column, width: int = 6) -> Column:
    """Product id of one list entry: up to ``width`` characters after its first ';'.

    An entry with no ';' gives ''.
    """
    c = as_column(column)
    pos = F.instr(c, ";")
    return F.when(pos > 0, c.substr(pos + 1, F.lit(width))).otherwise(F.lit(""))


def trim_whitespace(column: str | Column) -> Column:
    """Trim white space at both ends."""
    return F.regexp_replace(as_column(column), r"^\s+|\s+$", "")


def normalized_term(column: str | Column) -> Column:
    """A search term with surrounding white space removed, lower-cased."""
    return F.lower(trim_whitespace(column))
