"""Crash-safe updates for tables that are rewritten from their own contents.

Replacing a whole table is atomic, but overwriting partitions is not: an interrupted overwrite would
destroy the rows that a retry needs. Partition updates are therefore staged first, then published.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hashmark.sources.warehouse import Table


@dataclass(frozen=True)
class RevisionStore:
    """Commits named revisions of ``table``, which may be partitioned by one integer ``partition_column``."""

    table: Table
    partition_column: str | None = None

    def current(self) -> str:
        """Publish any revision left staged by an interrupted run, then return the latest revision name or ``""``."""
        if self.partition_column and self._staged.note("pending"):
            self._publish()
        return self.table.note("revision", "")

    def commit(
        self, df: DataFrame, revision: str, partitions: Collection[int] = ()
    ) -> None:
        """Overwrite the table or its given ``partitions`` with ``df``, which may be derived from the table itself."""
        if self.partition_column:
            self._staged.replace(df, notes={"pending": [revision, sorted(partitions)]})
            self._publish()
        else:
            self.table.replace(df, notes={"revision": revision})

    @property
    def _staged(self) -> Table:
        return Table(self.table.spark, f"{self.table.path}.staged")

    def _publish(self) -> None:
        revision, partitions = self._staged.note("pending")
        self.table.replace_where(self._staged.read(), self.partition_column, partitions)
        self.table.set_note("revision", revision)
        self._staged.set_note("pending", None)
