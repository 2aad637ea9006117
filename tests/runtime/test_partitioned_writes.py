import pytest

from hashmark.sources.raw import RawStore
from hashmark.sources.warehouse import Warehouse


@pytest.mark.parametrize("store", [RawStore, Warehouse])
def test_partitioned_write_does_not_sort(spark, tmp_path, store):
    session = store(spark.newSession(), str(tmp_path)).spark
    name = f"folders_of_{store.__name__}"
    session.sql(
        f"CREATE TABLE {name} (id long, season long) USING parquet PARTITIONED BY (season)"
    )
    try:
        plan = (
            session.sql(f"EXPLAIN INSERT INTO {name} SELECT id, id % 4 FROM range(100)")
            .first()
            .plan
        )
    finally:
        session.sql(f"DROP TABLE {name}")
    assert "WriteFiles" in plan and "Sort" not in plan
