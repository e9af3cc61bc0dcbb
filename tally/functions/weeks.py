"""Sunday-based report weeks.

Reports count by weeks that start on Sunday.  The week number is the day of
year of the first Sunday strictly after the date, divided by 7 and rounded half
up, so 2020-03-01 is week 10 and the week of 2020-12-27 is week 0.  Numbers
repeat every year: group and join on ``week_start``, never on the number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_start(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def week_start(d: Column | str) -> Column:
    """The Sunday on or before the date (or the timestamp's date)."""
    day = F.to_date(_col(d))
    return F.date_sub(day, F.dayofweek(day) - 1)


def week_number(d: Column | str) -> Column:
    """Day of year of the first Sunday strictly after the date, over 7, rounded half up (0..53)."""
    doy = F.dayofyear(F.next_day(F.to_date(_col(d)), "SU"))
    # (2*doy + 7) / 14 is never an integer, so floor gives exact half-up rounding of doy / 7.
    return F.floor((doy * 2 + 7) / 14).cast("int")


def week_label(d: Column | str) -> Column:
    """Label such as ``10: {03/01 - 03/07}``: week number, then the week's Sunday and Saturday as MM/DD."""
    ws = week_start(d)
    return F.concat(
        week_number(d).cast("string"),
        F.lit(": {"),
        F.date_format(ws, "MM/dd"),
        F.lit(" - "),
        F.date_format(F.date_add(ws, 6), "MM/dd"),
        F.lit("}"),
    )


def infer_year(week: Column | str, latest_week: Column | int, year: Column | int) -> Column:
    """Year of a year-less week number: the current year up to ``latest_week``, else the year before."""
    y = year if isinstance(year, Column) else F.lit(year)
    lw = latest_week if isinstance(latest_week, Column) else F.lit(latest_week)
    return F.when(_col(week) <= lw, y).otherwise(y - 1)
