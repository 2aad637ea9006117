import shutil

import pytest
from pyspark.sql import SparkSession

from hashmark.jobs.gold import refresh_gold
from hashmark.jobs.silver import refresh_silver
from hashmark.plans.silver import TABLES
from hashmark.runtime.session import SESSION_SETTINGS, configure
from hashmark.sources.feeds import open_archive
from hashmark.sources.raw import RawStore
from hashmark.sources.warehouse import Warehouse
from tests.support.league import DATA_DIR
from tests.support.roughen import inject_dirty_data

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **SESSION_SETTINGS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "5000",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn700m",
    }
    session = configure(
        SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def raw(spark, tmp_path):
    return RawStore(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def rough_archive(tmp_path_factory):
    """Return the path to an archive of the sample feeds with dirty rows injected."""
    return inject_dirty_data(DATA_DIR / "sf0.01", tmp_path_factory.mktemp("archive"))


@pytest.fixture(scope="session")
def rough_warehouse(spark, rough_archive, tmp_path_factory):
    """Return the path to a copy of ``rough_archive`` with all silver and gold tables built."""
    location = shutil.copytree(
        rough_archive, str(tmp_path_factory.mktemp("stored") / "warehouse")
    )
    target_warehouse = Warehouse(spark, location)
    refresh_gold(
        refresh_silver(
            open_archive(spark, location), target_warehouse, list(TABLES.values())
        ),
        target_warehouse,
    )
    return location
