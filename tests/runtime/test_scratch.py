from pathlib import Path
from unittest.mock import Mock

import pytest

from hashmark.runtime import RollingCopy, files, materialize_measured, scratch_folder
from tests.support.compare import collect_values
from tests.support.disturb import settings


def test_materializes_to_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            df, metrics = materialize_measured(spark.range(4), {"total": "sum(id)"})
    assert (collect_values(df, "id"), metrics) == ([0, 1, 2, 3], {"total": 6})
    assert all(str(tmp_path) in path for path in df.inputFiles())


def test_collects_metrics_for_empty_input(spark):
    df, metrics = materialize_measured(
        spark.range(4).filter("false"), {"rows": "count(*)", "most": "max(id)"}
    )
    assert (df.count(), metrics) == (0, {"rows": 0, "most": None})


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(session, "rows")


def test_create_temp_dir_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.create_temp_dir(spark, str(tmp_path))


def test_scratch_paths_are_unique_and_do_not_exist_yet(spark):
    first = scratch_folder(spark, "rows")
    second = scratch_folder(spark, "rows")
    assert first != second and not Path(first).exists()


def test_rolling_copy_retains_only_last_two_checkpoints(spark):
    checkpoints, state, paths = (
        RollingCopy(spark),
        spark.range(0, 1, numPartitions=1),
        [],
    )
    for _ in range(4):
        state, _ = checkpoints.store(state.selectExpr("id + 1 AS id"))
        paths += state.inputFiles()
    assert collect_values(state, "id") == [4]
    assert [Path(path.removeprefix("file:")).exists() for path in paths] == [
        False,
        False,
        True,
        True,
    ]
