"""Peak-hour schedules: comma-separated UTC hour ranges such as `9-12,17-20`.

Ranges are start-inclusive and end-exclusive, and wrap past midnight if the start is greater
than the end. Spaces around numbers and blank entries are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Morning and evening peak hours.
DEFAULT_SCHEDULE = "9-12,17-20"

_RANGE_OR_BLANK_PATTERN = r"^ *([0-9]+ *- *[0-9]+ *)?\z"


def is_valid_schedule(schedule: Column) -> Column:
    """Return whether every entry in `schedule` is a range or blank. Null input returns false."""
    entries = F.split(schedule, ",")
    return schedule.isNotNull() & F.forall(
        entries, lambda entry: entry.rlike(_RANGE_OR_BLANK_PATTERN)
    )


def is_peak_hour(hour: Column, schedule: Column) -> Column:
    """Return whether `hour` is in any range of `schedule`, or null if the schedule is invalid."""
    hour_key = _numeric_sort_key(hour.cast("string"))

    def contains_hour(entry: Column) -> Column:
        start = _numeric_sort_key(F.substring_index(entry, "-", 1))
        end = _numeric_sort_key(F.substring_index(entry, "-", -1))
        started = hour_key >= start
        not_ended = hour_key < end
        return F.when(start > end, started | not_ended).otherwise(started & not_ended)

    return F.when(
        is_valid_schedule(schedule), F.exists(F.split(schedule, ","), contains_hour)
    )


def _numeric_sort_key(digits: Column) -> Column:
    """Build a sort key that orders digit strings of any length numerically."""
    significant = F.ltrim(F.trim(digits), F.lit("0"))
    return F.struct(F.length(significant).alias("size"), significant.alias("digits"))
