"""Tests for re-reading a subset of an inbox's files."""

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql.types import StructType

from hashmark.runtime import materialize
from hashmark.sources.inbox import Inbox
from tests.support.compare import rows_of


@pytest.fixture
def inbox(spark, tmp_path):
    inbox_dir = tmp_path / "an inbox"
    inbox_dir.mkdir()
    for file_id in (1, 2, 3):
        parquet.write_table(
            pa.table({"id": [file_id] * 2}), inbox_dir / f"{file_id}.parquet"
        )
    return Inbox(spark, str(inbox_dir), StructType.fromDDL("id long"))


def test_reads_only_selected_files(inbox):
    selected = materialize(inbox.read().filter("id < 3"))
    # Corrupt the unselected file so that reading it would fail.
    with open(f"{inbox.path}/3.parquet", "w") as file:
        file.write("unreadable")
    assert rows_of(inbox.read_files(selected), "id") == [(1,), (1,), (2,), (2,)]
    assert inbox.read_files(selected.limit(0)).isEmpty()


def test_returns_same_rows_when_file_list_exceeds_limit(inbox, monkeypatch):
    monkeypatch.setattr("hashmark.sources.inbox.MAX_NAMED_FILES", 1)
    selected = materialize(inbox.read().filter("id < 3"))
    assert rows_of(inbox.read_files(selected), "id") == [(1,), (1,), (2,), (2,)]
