"""Column expressions for raw text fields: emptiness, money, dates, zips, names.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = "\\N"  # the text a delimited export writes for NULL

PRICE_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
ZIP_PATTERN = r"^[0-9]{1,5}\z"


def is_empty(c: Column) -> Column:
    """True for NULL, '' or the NULL marker ``\\N``."""
    return c.isNull() | (c == F.lit("")) | (c == F.lit(NULL_MARKER))


def empty_to_null(c: Column) -> Column:
    """The text itself, or NULL when the field is empty."""
    return F.when(is_empty(c), F.lit(None).cast("string")).otherwise(c)


def money_digits(raw: Column) -> Column:
    """Price text with surrounding spaces trimmed and every '$' removed."""
    return F.replace(F.trim(raw), F.lit("$"), F.lit(""))


def parse_money(raw: Column) -> tuple[Column, Column]:
    """(price, ok) for price text such as ``$1.50`` or `` $2.99 ``.

    Empty fields give (NULL, true). Otherwise the text without '$' must be
    digits with an optional fraction; the value is rounded half up to cents.
    A value too large for DECIMAL(12,2) fails as well.
    """
    digits = money_digits(raw)
    well_formed = digits.rlike(PRICE_PATTERN)
    value = F.when(well_formed, digits.try_cast("decimal(12,2)"))
    ok = is_empty(raw) | (well_formed & value.isNotNull())
    price = F.when(~is_empty(raw) & ok, value).cast("decimal(12,2)")
    return price, ok


def parse_us_date(raw: Column) -> tuple[Column, Column]:
    """(date, ok) for month/day/year text with 1-2 digit month and day.

    Empty fields give (NULL, true). ``02/30/1995``, ISO dates and text with
    surrounding spaces fail.
    """
    well_formed = raw.rlike(US_DATE_PATTERN)
    value = F.when(well_formed, F.try_to_date(raw, "M/d/yyyy"))
    ok = is_empty(raw) | value.isNotNull()
    return F.when(~is_empty(raw), value), ok


def parse_zip(raw: Column) -> tuple[Column, Column]:
    """(zip, ok): one to five digits after trimming spaces, read as an integer."""
    trimmed = F.trim(raw)
    well_formed = trimmed.rlike(ZIP_PATTERN)
    value = F.when(well_formed, trimmed.cast("int"))
    ok = is_empty(raw) | well_formed
    return F.when(~is_empty(raw), value), ok


def full_name(first: Column, last: Column) -> Column:
    """'First Last'; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def extend_price(unit_price: Column, quantity: Column) -> Column:
    """Exact line total: unit price times quantity, as DECIMAL(18,2)."""
    return (unit_price * quantity).cast("decimal(18,2)")


def char_length(c: Column) -> Column:
    """Length in code points."""
    return F.char_length(c)
