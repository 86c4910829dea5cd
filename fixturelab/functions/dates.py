"""Date parsing for day-first match dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day and month of one or two digits, year of two or four digits, separated by '/'.
DAY_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})\z"

# Two-digit years from this value upwards belong to the 1900s, lower ones to the 2000s.
TWO_DIGIT_YEAR_PIVOT = 69


def parse_day_first_date(text: Column) -> Column:
    """Parse ``d/m/yy`` or ``d/m/yyyy`` into a date; anything else, or an impossible day, is null.

    Two-digit years 69-99 mean 1969-1999 and 00-68 mean 2000-2068.  One regular expression checks the
    shape; the cast of the reordered parts rejects impossible calendar days such as 31/02.
    """
    day = F.substring_index(text, "/", 1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.substring_index(text, "/", -1)
    century = F.when(F.length(year) == 4, "").when(year >= str(TWO_DIGIT_YEAR_PIVOT), "19").otherwise("20")
    iso = F.concat(century, year, F.lit("-"), month, F.lit("-"), day)
    return F.when(text.rlike(DAY_FIRST_PATTERN), iso.try_cast("date"))
