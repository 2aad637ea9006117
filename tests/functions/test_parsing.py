from datetime import UTC, date, datetime

from pyspark.sql.functions import col, unix_seconds

from hashmark.functions.parsing import clock_seconds, id_set, iso_date, zoned_timestamp
from hashmark.runtime import literal_table
from tests.support.disturb import settings


def parse_each(spark, parser, texts):
    df = literal_table(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", parser(col("text"))).collect())


def test_iso_date_parses_only_complete_valid_dates(spark):
    malformed = [
        "2023-02-29",
        "2024",
        "2024-9-8",
        "2024-09-08 13:00",
        " 2024-09-08",
        "2024-09-08\n",
        "",
        None,
    ]
    expected = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(malformed)}
    assert parse_each(spark, iso_date, expected) == expected


def test_clock_seconds_requires_two_integer_parts_without_overflow(spark):
    malformed = [
        "7",
        "x:10",
        "2:",
        "1.5:00",
        "99999999:00",
        "9223372036854775807:00",
        None,
    ]
    expected = {
        "2:05": 125,
        "0:00": 0,
        "12:75": 795,
        "1:02:03": 62,
        **dict.fromkeys(malformed),
    }
    assert parse_each(spark, clock_seconds, expected) == expected


def test_id_lists_are_trimmed_deduplicated_and_sorted(spark):
    expected = {
        "b;a;b;": ["a", "b"],
        " b ;a c; ;b": ["a c", "b"],
        "é;Z;a": ["Z", "a", "é"],
        ";": [],
        "": [],
        None: [],
    }
    assert parse_each(spark, id_set, expected) == expected


def test_zoned_timestamp_handles_dst_regardless_of_session_time_zone(spark):
    instants = {
        ("2024-09-05", "20:20"): datetime(2024, 9, 6, 0, 20, tzinfo=UTC),
        ("2024-12-01", "13:00"): datetime(2024, 12, 1, 18, 0, tzinfo=UTC),
        ("2024-11-03", "01:30"): datetime(2024, 11, 3, 5, 30, tzinfo=UTC),
        ("2024-03-10", "02:30"): datetime(2024, 3, 10, 7, 30, tzinfo=UTC),
    }
    malformed = [
        ("2024-12-01", None),
        ("2024-12-01", "9:30"),
        ("2024-12-01", "24:00"),
        ("2024-02-30", "13:00"),
    ]
    expected = {
        **{local_time: instant.timestamp() for local_time, instant in instants.items()},
        **dict.fromkeys(malformed),
    }

    df = literal_table(spark, expected, "day string, time string")
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        epoch_seconds = unix_seconds(
            zoned_timestamp(col("day"), col("time"), "America/New_York")
        )
        assert {
            (day, time): value
            for day, time, value in df.select("*", epoch_seconds).collect()
        } == expected
