"""Shared Spark utilities for sessions, file I/O, scratch storage, size estimation and concurrent actions."""

from hashmark.runtime.concurrency import map_concurrently, run_concurrently
from hashmark.runtime.parquet import (
    encoding_options,
    gather_folders,
    is_wide,
    write_parquet,
)
from hashmark.runtime.scratch import (
    RollingCopy,
    materialize,
    materialize_measured,
    scratch_folder,
)
from hashmark.runtime.session import (
    build_session,
    configure,
    configure_wide_tables,
    literal_table,
    shuffle_partitions,
)
from hashmark.runtime.sizes import broadcast_if_small, fits_broadcast, sorting_tasks

__all__ = [
    "RollingCopy",
    "broadcast_if_small",
    "build_session",
    "configure",
    "configure_wide_tables",
    "encoding_options",
    "fits_broadcast",
    "gather_folders",
    "is_wide",
    "literal_table",
    "map_concurrently",
    "materialize",
    "materialize_measured",
    "run_concurrently",
    "scratch_folder",
    "shuffle_partitions",
    "sorting_tasks",
    "write_parquet",
]
