"""Display formats used by the store's reports, as plain string columns.

Numbers stay numeric in every report; these helpers add text columns next to
them for screens and exported tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The store reports money in Indian rupees, with this sign before the amount.
CURRENCY_SIGN = "₹"
# Text shown for a date that does not exist (never sold, never delivered).
NEVER = "Never"
# Text shown when a receipt has no known customer.
WALK_IN = "Walk-in"


def currency(c: Column) -> Column:
    """'₹1,234.50'; null stays null."""
    return F.when(c.isNotNull(), F.concat(F.lit(CURRENCY_SIGN), F.format_number(c.cast("double"), 2)))


def percent(c: Column, places: int = 1) -> Column:
    """'12.5%'; null stays null."""
    return F.when(c.isNotNull(), F.concat(F.format_number(c.cast("double"), places), F.lit("%")))


def truncate(c: Column, width: int) -> Column:
    """The first `width` characters followed by '...' when longer."""
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit("..."))).otherwise(c)


def day_or_never(c: Column) -> Column:
    """'YYYY-MM-DD', or 'Never' when missing."""
    return F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit(NEVER))


def minute_or_never(c: Column) -> Column:
    """'YYYY-MM-DD HH:MM', or 'Never' when missing."""
    return F.coalesce(F.date_format(c, "yyyy-MM-dd HH:mm"), F.lit(NEVER))


def days_or_never(c: Column, never: int = 999) -> Column:
    """A day count as text, 'Never' for the never-sold marker."""
    return F.when(c == never, F.lit(NEVER)).otherwise(c.cast("string"))


def clean_text(c: Column) -> Column:
    """Trimmed text, null when blank (how entered values are stored)."""
    return F.nullif(F.trim(c), F.lit(""))
