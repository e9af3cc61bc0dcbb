"""Number, date and text formats of the printed reports.

The printed reports follow the claims database's number masks: counts as ``999,999``
right-aligned in 8 characters, money as ``$999,999,999.00`` right-aligned in 16,
percentages as plain number text with ``%``, and dates as ``DD-MON-YY``.
Values that do not fit a mask print as a row of ``#``.  Reports keep typed
columns; these functions are a separate projection applied last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_count(c: Column | str, pad: bool = True) -> Column:
    """Count in mask ``999,999``: thousands commas, right-aligned in 8; ``########`` above 999,999."""
    c = _col(c)
    text = F.format_number(c, 0)
    if not pad:
        return text
    return F.when(c.isNull(), F.lit(None)).when(F.abs(c) > 999999, F.lit("#" * 8)).otherwise(F.lpad(text, 8, " "))


def format_money(c: Column | str, pad: bool = True) -> Column:
    """Money in mask ``$999,999,999.00``.

    Rounded half up to cents, ``-`` then ``$`` directly before the digits,
    thousands commas, two decimals and no zero before the point below 1
    (``$.50``).  Padded to 16 characters, or 16 ``#`` above 999,999,999.99.
    """
    c = _col(c)
    cents = F.round(c.cast("decimal(38,2)"), 2)
    digits = F.regexp_replace(F.format_number(F.abs(cents), 2), r"^0\.", ".")
    text = F.concat(F.when(cents < 0, F.lit("-")).otherwise(F.lit("")), F.lit("$"), digits)
    if not pad:
        return text
    return (
        F.when(c.isNull(), F.lit(None))
        .when(F.abs(cents) > F.lit(999999999.99).cast("decimal(38,2)"), F.lit("#" * 16))
        .otherwise(F.lpad(text, 16, " "))
    )


def plain_number(c: Column | str) -> Column:
    """Decimal as plain text without trailing zeros or a zero before the point: 50, .5, -66.67, 0."""
    text = _col(c).cast("decimal(38,6)").cast("string")  # with more places a zero can come out as 0E-10
    text = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    text = F.regexp_replace(text, r"\.$", "")
    return F.regexp_replace(text, r"^(-?)0\.", "$1.")


def format_percent(c: Column | str) -> Column:
    """Percentage text: plain number then ``%``; NULL stays NULL."""
    return F.concat(plain_number(c), F.lit("%"))


def trend_arrow(pct: Column | str) -> Column:
    """``↓`` for a negative change, ``↑`` otherwise (zero and NULL included)."""
    return F.when(_col(pct) < 0, F.lit("↓")).otherwise(F.lit("↑"))


def percent_with_arrow(pct: Column | str) -> Column:
    """``12.5%↑``, ``-66.67%↓``; a NULL change is a bare ``↑``."""
    return F.concat(F.coalesce(format_percent(pct), F.lit("")), trend_arrow(pct))


def report_date(d: Column | str) -> Column:
    """Date in the database's default text form, ``DD-MON-YY`` with an upper-case English month."""
    return F.upper(F.date_format(_col(d), "dd-MMM-yy"))


def prefix_before(c: Column | str, delim: str = ":") -> Column:
    """Text before the first ``delim``; NULL when it does not occur."""
    c = _col(c)
    pos = F.instr(c, delim)
    return F.when(pos > 0, F.substring_index(c, delim, 1))


def parse_grouped_int(c: Column | str, kind: str = "bigint") -> Column:
    """Integer written with thousands separators and padding; NULL when it is not an integer."""
    return F.regexp_replace(_col(c), r"[,\s]", "").try_cast(kind)


# Date texts the reports accept as cutoffs: day, English month name, year, optional hour.
REPORT_DATE_PATTERNS = ("d MMM yyyy HH", "d MMM yyyy", "d-MMM-yyyy HH", "d-MMM-yyyy", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")


def parse_report_date(c: Column | str) -> Column:
    """Parse ``14 Mar 2020``, ``14-MAR-2020 21`` or ISO text into a zone-less timestamp; NULL when nothing matches.

    Month names are matched in any case (``MAR``, ``mar``, ``Mar``).
    """
    text = F.initcap(F.lower(F.trim(_col(c))))
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(p)).cast("timestamp_ntz") for p in REPORT_DATE_PATTERNS])
