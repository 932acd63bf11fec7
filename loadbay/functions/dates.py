"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.functions.text import ColumnOrName, matches_fully

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)


def time_bucket(instant: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned time bucket containing ``instant``."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def utc_date(instant: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_bucket(instant, DAY).cast("int"))


def parse_short_date(text: ColumnOrName, max_year: Column) -> Column:
    """Parse a ``dd-MMM-yy`` string, returning null for other formats or invalid dates.

    The two-digit year resolves to the latest matching year not after ``max_year``. Spark's
    built-in parser would read 87 as 2087.
    """
    well_formed = F.when(
        matches_fully(text, "[0-9]{2}-[A-Za-z]{3}-[0-9]{2}"), F.upper(text)
    )
    short_year = F.substring(well_formed, 8, 2).cast("int")
    year = max_year - F.pmod(max_year - short_year, 100)
    month = F.array_position(F.lit(list(_MONTHS)), F.substring(well_formed, 4, 3))
    dash = F.lit("-")
    return F.concat(year, dash, month, dash, F.substring(well_formed, 1, 2)).try_cast(
        "date"
    )
