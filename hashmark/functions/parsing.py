"""Strict parsers for dates, times, durations and ID lists that arrive as strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    split_part,
    try_add,
    try_multiply,
    when,
)

ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
TIME_OF_DAY_PATTERN = r"\A([01]\d|2[0-3]):[0-5]\d\z"
ID_SEPARATOR = ";"
# Matches the text between separators, excluding leading and trailing spaces.
ID_PATTERN = "[^; ](?:[^;]*[^; ])?"


def iso_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date. A plain cast would also accept ``2024`` or trailing text."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def clock_seconds(text: Column) -> Column:
    """Convert an ``M:SS`` duration to seconds."""
    minutes, seconds = (
        split_part(text, lit(":"), lit(part)).try_cast("bigint") for part in (1, 2)
    )
    return try_add(try_multiply(minutes, lit(60)), seconds).try_cast("int")


def zoned_timestamp(date_col: Column, time_col: Column, time_zone: str) -> Column:
    """Parse a local ``YYYY-MM-DD`` date and ``HH:mm`` time in ``time_zone`` into a timestamp.

    Times in a daylight saving overlap resolve to their first occurrence, and times in a gap are
    shifted forward one hour. The result is independent of the session time zone.
    """
    text = concat(date_col, lit(" "), time_col, lit(f":00 {time_zone}"))
    return when(
        date_col.rlike(ISO_DATE_PATTERN) & time_col.rlike(TIME_OF_DAY_PATTERN),
        text.try_cast("timestamp_ltz"),
    )


def contains_any_id(text: Column) -> Column:
    """Check whether the list contains any ID. Much cheaper than parsing it with ``id_set``."""
    return text.rlike("[^; ]")


def id_set(text: Column) -> Column:
    """Parse a ``;``-separated list into distinct, sorted, non-empty IDs. Null input returns an empty array."""
    text = coalesce(text, lit(""))
    trimmed_ids = regexp_extract_all(text, lit(ID_PATTERN), 0)
    split_ids = array_remove(split(text, ID_SEPARATOR), "")
    return sort_array(
        array_distinct(when(text.contains(" "), trimmed_ids).otherwise(split_ids))
    )
