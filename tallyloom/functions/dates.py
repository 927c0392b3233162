"""Date expressions that do not depend on the session time zone or locale."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    find_in_set,
    floor,
    get,
    lit,
    split,
    when,
)

from tallyloom.functions.fields import matches_pattern

SECONDS_PER_DAY = 86_400
# Month abbreviations used in the catalog.
MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]


def utc_day(unix_seconds: Column) -> Column:
    """Convert a Unix timestamp to its UTC date."""
    return date_from_unix_date(floor(unix_seconds / SECONDS_PER_DAY).cast("int"))


def parse_catalog_date(text: Column) -> Column:
    """Parse a date like `04-Nov-2018`, returning null for other formats and invalid dates."""
    parts = split(text, "-")
    month = find_in_set(get(parts, 1), lit(",".join(MONTHS)))
    iso = concat_ws("-", get(parts, 2), month.cast("string"), get(parts, 0))
    return when(
        matches_pattern(text, "[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}"), iso.try_cast("date")
    )
