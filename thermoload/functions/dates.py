"""Calendar dates from the year, month and day fields of a feed line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readings are defined for this span of years; dates outside it are feed errors.
FIRST_YEAR = 2010
LAST_YEAR = 2021


def real_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The date of (year, month, day), or null when they do not form a real calendar date.

    ``try_make_timestamp_ntz`` returns null instead of raising under ANSI mode,
    so a day 0 or a 30 February becomes null rather than failing the job.
    """
    y, m, d = (F.col(c) if isinstance(c, str) else c for c in (year, month, day))
    return F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def reading_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The date of a reading, null unless it is a real date from FIRST_YEAR to LAST_YEAR."""
    y = F.col(year) if isinstance(year, str) else year
    return F.when(y.between(FIRST_YEAR, LAST_YEAR), real_date(y, month, day))
