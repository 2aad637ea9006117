"""Test which files a task must load fully into memory under schema drift. All plays are synthetic."""

from hashmark.sources.footers import file_layouts
from hashmark.streaming import bronze
from tests.streaming.test_bronze import read_bronze_plays, write_raw_plays
from tests.support.league import DAY_1, DAY_2, DAY_3


def test_only_mixed_schema_snapshots_are_fully_read_for_schema_detection(
    raw, warehouse, monkeypatch
):
    fully_read_paths = []

    def spy_file_layouts(spark, paths):
        fully_read_paths.extend(paths)
        return file_layouts(spark, paths)

    monkeypatch.setattr(bronze, "file_layouts", spy_file_layouts)
    write_raw_plays(raw, DAY_1, play_id=[1])
    write_raw_plays(raw, DAY_2, play_id=[2.5])
    write_raw_plays(raw, DAY_3, "first", play_id=[3])
    mixed_schema_dir = write_raw_plays(raw, DAY_3, "second", play_id=["4"]).parent
    bronze.ingest(raw, warehouse)
    assert fully_read_paths == [f"{mixed_schema_dir}/"]
    loaded_rows = read_bronze_plays(warehouse, "play_id", "_rescued_data")
    assert loaded_rows == [
        (None, '{"play_id":"4"}'),
        (None, '{"play_id":2.5}'),
        (1, None),
        (3, None),
    ]
