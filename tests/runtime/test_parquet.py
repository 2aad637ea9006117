"""Tests for Parquet encoding and compression. All test data is synthetic."""

from pyarrow import parquet

from hashmark.runtime import write_parquet
from tests.support.compare import assert_same_rows
from tests.support.league import carry, create_feed_df


def read_first_column_metadata(directory):
    return (
        parquet.read_metadata(next(directory.glob("*.parquet"))).row_group(0).column(0)
    )


def test_only_wide_tables_use_zstd_without_dictionary_encoding(spark, tmp_path):
    plays = create_feed_df(spark, "pbp", [carry(play_id) for play_id in range(100)])
    write_parquet(plays, str(tmp_path / "wide"))
    write_parquet(plays.select("game_id"), str(tmp_path / "narrow"))
    wide = read_first_column_metadata(tmp_path / "wide")
    narrow = read_first_column_metadata(tmp_path / "narrow")
    assert (wide.has_dictionary_page, wide.compression, wide.statistics.min) == (
        False,
        "ZSTD",
        "G1",
    )
    assert (narrow.has_dictionary_page, narrow.compression) == (True, "SNAPPY")
    assert_same_rows(spark.read.parquet(str(tmp_path / "wide")), plays)
