"""Test landing a history with more snapshots than a task's open file limit. All plays are synthetic."""

from datetime import timedelta

from hashmark.sources.feeds import PBP, open_archive
from tests.support.compare import rows_of
from tests.support.disturb import settings
from tests.support.events import recorded_writers
from tests.support.league import DAY_1, carry, write_archive

SMALL_TASKS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


def test_row_group_with_many_snapshots_is_written_without_sorting(spark, raw, tmp_path):
    expected = [(i, DAY_1 + timedelta(i)) for i in range(60)]
    feeds = open_archive(
        spark,
        write_archive(
            tmp_path / "feeds",
            pbp=[carry(key, ingest_date=day) for key, day in expected],
        ),
    )
    with settings(spark, SMALL_TASKS_CONF), recorded_writers(
        spark, tmp_path / "log"
    ) as task_metrics:
        assert raw.write(PBP, feeds("pbp")) == len(expected)
    assert {
        peak_memory for records_written, peak_memory in task_metrics if records_written
    } == {0}
    assert rows_of(raw.read(PBP), "play_id", "ingest_date") == expected
