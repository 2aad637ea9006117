"""Append newly landed files to the bronze history tables, exactly once and with lineage.

The stream carries file paths instead of rows, because files in one feed may have different schemas.
Each group of schema-compatible files is read natively and conformed to the table: new columns extend
its schema, and values with a conflicting type go to the rescued data column.

Every consumed file is logged. Late-arriving files are appended to their snapshot. If a snapshot's consumed
files are missing, it has been overwritten; it is reported and left unchanged until the table is rebuilt.
"""

import logging
from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    current_timestamp,
    expr,
    lit,
    sort_array,
    substring_index,
    try_element_at,
)
from pyspark.sql.types import StructType

from hashmark.operators.drift import (
    INGESTED_AT,
    LINEAGE_COLUMNS,
    LOAD_ID,
    RESCUED_DATA,
    SOURCE_FILE,
    conform_to_schema,
    merge_schemas,
)
from hashmark.operators.snapshots import SNAPSHOT_DATE
from hashmark.runtime import (
    files,
    literal_table,
    map_concurrently,
    materialize,
    run_concurrently,
)
from hashmark.sources.feeds import BRONZE_TABLES, FEEDS
from hashmark.sources.footers import (
    infer_common_schema,
    count_files,
    file_layouts,
    list_files,
)
from hashmark.sources.inbox import MAX_FILE_AGE
from hashmark.sources.raw import (
    PARTITION_TYPES,
    RawStore,
    feed_subdir,
    extract_feed_subdir,
)
from hashmark.sources.warehouse import Table, Warehouse
from hashmark.streaming.batches import process_available_batches

log = logging.getLogger(__name__)

FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
CONSUMED_FILES_SCHEMA = (
    "table_name string, folder string, file_name string, length long, run_number int"
)
INVENTORY_SCHEMA = """
    folder string, table_name string, season int, ingest_date date, run_number int, row_count long, rescued_rows long"""
LINEAGE_SCHEMA = f"{SOURCE_FILE} string, {INGESTED_AT} timestamp, {LOAD_ID} int, {RESCUED_DATA} string"
COUNTS = {"rows": "count(*)", "rescued": f"count({RESCUED_DATA})"}
# Maps each bronze table to its feed and stat type.
SOURCES = {
    name: (feed, stat_type)
    for feed in FEEDS.values()
    for name, stat_type in feed.tables.items()
}


class FileBatch(NamedTuple):
    """New files in one snapshot folder.

    ``files`` counts the new files and ``consumed`` those already loaded. Empty ``names`` means the whole folder.
    """

    folder: str
    table_name: str
    consumed: int
    files: int
    names: Sequence[str]


class IngestWarning(NamedTuple):
    """A row of the ``warning_log`` table."""

    table_name: str
    rule_name: str
    rows_checked: int
    violations: int


def file_log(warehouse: Warehouse) -> Table:
    """Return the audit table of loaded files, with each file's ``folder``, run, table name and ``generation``."""
    return warehouse.table("audit", "bronze_files")


def warning_log(warehouse: Warehouse) -> Table:
    """Return the audit table of warnings per run and table.

    It counts rows with rescued values (``nothing_rescued``) and skipped snapshots (``landed_once``).
    """
    return warehouse.table("audit", "bronze_warnings")


def get_consumed_files(warehouse: Warehouse) -> DataFrame:
    """Return the logged files whose rows are in bronze, excluding entries from before a table's last rebuild."""
    if not file_log(warehouse).exists():
        return literal_table(warehouse.spark, [], CONSUMED_FILES_SCHEMA)
    current_generations = [
        f"{name} {warehouse.table('bronze', name).note('generation', 0)}"
        for name in BRONZE_TABLES
    ]
    entries_df = (
        file_log(warehouse)
        .read()
        .filter(concat_ws(" ", "table_name", "generation").isin(current_generations))
    )
    return entries_df.select(StructType.fromDDL(CONSUMED_FILES_SCHEMA).names)


def initialize_table(warehouse: Warehouse, name: str, schema: StructType) -> None:
    """Create an empty bronze table with a known schema, unless the table already exists."""
    table = warehouse.table("bronze", name)
    if not table.exists():
        table.replace(
            _empty_bronze_df(warehouse.spark, name, schema),
            _get_partition_columns(name),
        )


def ingest(raw: RawStore, warehouse: Warehouse, run: int | None = None) -> None:
    """Incrementally load all new files, then stop. No rows are cleaned or dropped."""
    run = run or warehouse.start_run()
    if not files.exists(raw.spark, raw.root):
        raise FileNotFoundError(f"nothing has landed in {raw.root}")
    reader = raw.spark.readStream.format("binaryFile").schema(FILE_LISTING_SCHEMA)
    file_stream = reader.load(
        raw.root,
        recursiveFileLookup=True,
        pathGlobFilter="*.parquet",
        maxFileAge=MAX_FILE_AGE,
    )
    process_available_batches(
        file_stream.select("path", "length"),
        warehouse.checkpoint("bronze"),
        partial(_load_batch, raw, warehouse, run),
    )


def rebuild(raw: RawStore, warehouse: Warehouse, table_names: Collection[str]) -> None:
    """Fully refresh the given tables' rows, schemas and consumed files from their raw folders.

    Files are logged under a new generation that takes effect only when the table is replaced. An interrupted
    rebuild therefore updates all three or none, and later ingests resume from that state.
    """
    if unknown_tables := set(table_names).difference(SOURCES):
        raise ValueError(
            f"there is no bronze table {min(unknown_tables)!r}; the tables are {', '.join(SOURCES)}"
        )
    if missing_sources := [
        name
        for name in table_names
        if not files.exists(raw.spark, raw.path(*SOURCES[name]))
    ]:
        raise FileNotFoundError(
            f"nothing of {missing_sources[0]} has landed in {raw.root}"
        )
    run = warehouse.start_run()

    def rebuild_table(name: str) -> None:
        current_files_df = _map_files_to_tables(
            raw, list_files(raw.spark, [raw.path(*SOURCES[name])])
        )
        listing_df = current_files_df.withColumn("consumed", lit(0))
        file_batches = _collect_file_batches(listing_df)
        df = (
            _rows(raw, listing_df, file_batches, None)
            if file_batches
            else _empty_bronze_df(raw.spark, name, StructType())
        )
        entry = f"rebuild-{run}-{name}"
        table = warehouse.table("bronze", name)
        _log_files(warehouse, entry, run, current_files_df, {name: run})
        counts = table.replace(
            df, _get_partition_columns(name), notes={"generation": run}, measures=COUNTS
        )
        _log_warnings(
            warehouse,
            entry,
            run,
            [IngestWarning(name, "nothing_rescued", counts["rows"], counts["rescued"])],
        )

    map_concurrently(raw.spark, rebuild_table, set(table_names))


def inventory(raw: RawStore, warehouse: Warehouse) -> DataFrame:
    """Summarize bronze by source folder: the table, the run that first loaded it, and total and rescued row counts."""

    def read_lineage(name: str) -> DataFrame:
        df = warehouse.table("bronze", name).read()
        season_expr = "season" if "season" in df.columns else "int(NULL) AS season"
        return df.selectExpr(
            SOURCE_FILE,
            f"'{name}' AS table_name",
            season_expr,
            SNAPSHOT_DATE,
            RESCUED_DATA,
        )

    stored_tables = warehouse.stored("bronze", BRONZE_TABLES)
    if not stored_tables:
        return literal_table(warehouse.spark, [], INVENTORY_SCHEMA)
    group_keys = ["table_name", "season", SNAPSHOT_DATE]
    lineage_df = reduce(
        DataFrame.union, map_concurrently(raw.spark, read_lineage, stored_tables)
    )
    by_file_df = lineage_df.groupBy(SOURCE_FILE, *group_keys).agg(
        count("*").alias("rows"), count(RESCUED_DATA).alias("rescued")
    )
    by_folder_df = by_file_df.groupBy(
        raw.folder_of(col(SOURCE_FILE)).alias("folder"), *group_keys
    ).agg(F.sum("rows").alias("row_count"), F.sum("rescued").alias("rescued_rows"))
    first_runs_df = (
        get_consumed_files(warehouse)
        .groupBy("folder")
        .agg(F.min("run_number").alias("run_number"))
    )
    return by_folder_df.join(first_runs_df, "folder", "left").select(
        "folder", *group_keys, "run_number", "row_count", "rescued_rows"
    )


def _load_batch(
    raw: RawStore, warehouse: Warehouse, run: int, arrivals: DataFrame, batch_id: int
) -> None:
    """Load a micro-batch of files into bronze.

    The file log is written last, so a replay after an earlier failure overwrites the same partitions.
    """
    consumed_df = get_consumed_files(warehouse)
    consumed_counts_df = consumed_df.groupBy("folder").agg(count("*").alias("consumed"))
    new_files_df = _map_files_to_tables(raw, arrivals).join(
        consumed_df, ["folder", "file_name"], "left_anti"
    )
    new_files_df = new_files_df.join(consumed_counts_df, "folder", "left").fillna(
        0, "consumed"
    )
    file_batches = _collect_file_batches(new_files_df)
    if not file_batches:
        return

    overwritten_folders = _find_overwritten_folders(
        raw, consumed_df, [batch.folder for batch in file_batches if batch.consumed]
    )
    batches_by_table = defaultdict(list)
    for batch in file_batches:
        batches_by_table[batch.table_name].append(batch)

    def append_to_table(name: str) -> list[IngestWarning]:
        table = warehouse.table("bronze", name)
        valid_batches = [
            batch
            for batch in batches_by_table[name]
            if batch.folder not in overwritten_folders
        ]
        warnings = []
        if valid_batches:
            counts = table.replace_partitions(
                _rows(raw, new_files_df, valid_batches, table.schema()),
                _get_partition_columns(name),
                COUNTS,
            )
            warnings.append(
                IngestWarning(
                    name, "nothing_rescued", counts["rows"], counts["rescued"]
                )
            )
        if skipped_count := len(batches_by_table[name]) - len(valid_batches):
            warnings.append(
                IngestWarning(
                    name, "landed_once", len(batches_by_table[name]), skipped_count
                )
            )
        return warnings

    warnings = [
        warning
        for table_warnings in map_concurrently(
            warehouse.spark, append_to_table, batches_by_table
        )
        for warning in table_warnings
    ]
    _log_warnings(warehouse, f"batch-{batch_id}", run, warnings)
    generations = {
        name: warehouse.table("bronze", name).note("generation", 0)
        for name in batches_by_table
    }
    _log_files(
        warehouse,
        f"batch-{batch_id}-{run}",
        run,
        new_files_df.filter(~col("folder").isin(overwritten_folders)),
        generations,
    )


def _map_files_to_tables(raw: RawStore, listing_df: DataFrame) -> DataFrame:
    """Add ``table_name``, ``folder`` and ``file_name`` to a file listing, dropping files with no bronze table."""
    map_entries = ", ".join(
        f"'{feed_subdir(*source)}', '{name}'" for name, source in SOURCES.items()
    )
    path = col("path")
    table_name = try_element_at(expr(f"map({map_entries})"), extract_feed_subdir(path))
    path_columns = {
        "table_name": table_name,
        "folder": raw.folder_of(path),
        "file_name": substring_index(path, "/", -1),
    }
    return listing_df.withColumns(path_columns).filter("table_name IS NOT NULL")


def _collect_file_batches(
    listing_df: DataFrame, to_name: str = "consumed > 0"
) -> list[FileBatch]:
    """Collect one ``FileBatch`` per folder, with the names of the files matching the SQL condition ``to_name``."""
    file_names = expr(f"collect_list(file_name) FILTER (WHERE {to_name})")
    by_folder_df = listing_df.groupBy("folder", "table_name", "consumed").agg(
        count("*"), file_names
    )
    return [FileBatch(*row) for row in by_folder_df.collect()]


def _find_overwritten_folders(
    raw: RawStore, consumed_df: DataFrame, folders: list[str]
) -> list[str]:
    """Return the ``folders`` in which a previously loaded file is missing or has changed size."""
    if not folders:
        return []
    current_files_df = _map_files_to_tables(
        raw, list_files(raw.spark, [f"{raw.target}/{folder}" for folder in folders])
    )
    unmatched_df = consumed_df.filter(col("folder").isin(folders)).join(
        current_files_df, ["folder", "file_name", "length"], "left_anti"
    )
    overwritten_folders = sorted(
        folder for (folder,) in unmatched_df.select("folder").distinct().collect()
    )
    for folder in overwritten_folders:
        log.warning(
            "%s was landed again after it had been loaded; rebuild its table to take the new files",
            folder,
        )
    return overwritten_folders


def _rows(
    raw: RawStore,
    listing_df: DataFrame,
    file_batches: Sequence[FileBatch],
    known: StructType | None,
) -> DataFrame:
    """Read one table's file batches with lineage, using the ``known`` schema extended with any new columns.

    A folder may have gained files since it was listed, e.g. between a failure and the replay. Those files
    belong to a later micro-batch, so in that case only the listed files are read, by name.
    """
    df = _read_conformed(raw, file_batches, known)
    if count_files(df) == sum(batch.files for batch in file_batches):
        return df
    batch_files_df = listing_df.filter(
        col("folder").isin([batch.folder for batch in file_batches])
    )
    return _read_conformed(
        raw, _collect_file_batches(batch_files_df, to_name="true"), known
    )


def _read_conformed(
    raw: RawStore, file_batches: Sequence[FileBatch], known: StructType | None
) -> DataFrame:
    feed, stat_type = SOURCES[file_batches[0].table_name]

    def read_group(
        load_id: int, paths: list[str], schema: StructType | None
    ) -> DataFrame:
        df = raw.read(feed, stat_type, paths, schema)
        return df.withColumns({INGESTED_AT: current_timestamp(), LOAD_ID: lit(load_id)})

    paths_by_load_id = defaultdict(list)
    for folder, _, consumed_count, _, file_names in sorted(file_batches):
        paths_by_load_id[consumed_count] += [
            f"{raw.target}/{folder}/{name}" for name in sorted(file_names) or [""]
        ]
    groups = [
        (load_id, *group)
        for load_id, paths in paths_by_load_id.items()
        for group in _group_compatible_paths(raw, paths)
    ]
    group_dfs = run_concurrently(
        raw.spark, *(partial(read_group, *group) for group in groups)
    )

    merged_schema = merge_schemas(
        [known or StructType(), *(df.schema for df in group_dfs)]
    )
    source_fields = [
        field for field in merged_schema if field.name not in LINEAGE_COLUMNS
    ]
    target_schema = StructType(
        [
            *source_fields,
            *(merged_schema[name] for name in (SOURCE_FILE, INGESTED_AT, LOAD_ID)),
        ]
    )
    return reduce(
        DataFrame.union, (conform_to_schema(df, target_schema) for df in group_dfs)
    )


def _group_compatible_paths(
    raw: RawStore, paths: list[str]
) -> list[tuple[list[str], StructType | None]]:
    """Group paths that can be read together, earliest first, pairing each group with its schema if known.

    Types drift between snapshots far more often than within one, so folders are first grouped by footer schema.
    """
    if schema := infer_common_schema(raw.spark, paths):
        return [(paths, schema)]
    if len(paths) == 1 or not paths[0].endswith("/"):
        return _group_files_by_schema(raw, paths)
    folders_by_schema = defaultdict(list)
    schemas = map_concurrently(
        raw.spark, lambda path: infer_common_schema(raw.spark, [path]), paths
    )
    for path, schema in zip(paths, schemas, strict=True):
        folders_by_schema[schema].append(path)
    file_groups = (
        _group_files_by_schema(raw, folders_by_schema.pop(None))
        if None in folders_by_schema
        else []
    )
    return sorted(
        [
            *file_groups,
            *((folders, schema) for schema, folders in folders_by_schema.items()),
        ]
    )


def _group_files_by_schema(
    raw: RawStore, paths: list[str]
) -> list[tuple[list[str], None]]:
    """Group files by schema, as the fallback for mixed schemas in ``_group_compatible_paths``.

    Each file must fit in a task's memory. Files are listed individually only if their folder is not read as a whole.
    """
    layouts_df = materialize(_map_files_to_tables(raw, file_layouts(raw.spark, paths)))
    is_whole_folder = (F.min("layout") == F.max("layout")) & lit(paths[0].endswith("/"))
    folders_df = layouts_df.groupBy("folder").agg(is_whole_folder.alias("is_whole"))
    path = concat_ws(
        "/", lit(raw.target), "folder", expr("if(is_whole, '', file_name)")
    )
    groups_df = (
        layouts_df.join(folders_df, "folder")
        .groupBy("layout")
        .agg(sort_array(collect_set(path)).alias("paths"))
    )
    return sorted((row.paths, None) for row in groups_df.collect())


def _empty_bronze_df(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    partition_fields = [
        f"{column} {PARTITION_TYPES[column]}"
        for column in SOURCES[name][0].partition_columns
    ]
    return literal_table(
        spark,
        [],
        merge_schemas(
            [schema, StructType.fromDDL(", ".join([*partition_fields, LINEAGE_SCHEMA]))]
        ),
    )


def _get_partition_columns(name: str) -> list[str]:
    return [*SOURCES[name][0].partition_columns, LOAD_ID]


def _log_files(
    warehouse: Warehouse,
    entry: str,
    run: int,
    loaded_files_df: DataFrame,
    generations: dict[str, int],
) -> None:
    generations_df = literal_table(
        warehouse.spark, generations.items(), "table_name string, generation int"
    )
    entries_df = loaded_files_df.select(
        "table_name", "folder", "file_name", "length"
    ).join(broadcast(generations_df), "table_name")
    entries_df = entries_df.withColumns({"run_number": lit(run), "entry": lit(entry)})
    file_log(warehouse).replace_partitions(entries_df.hint("rebalance"), ["entry"])


def _log_warnings(
    warehouse: Warehouse, entry: str, run: int, warnings: Sequence[IngestWarning]
) -> None:
    for name, rule, rows_checked, violations in warnings:
        if violations:
            log.warning(
                "%s: %s does not hold for %d of %d",
                name,
                rule,
                violations,
                rows_checked,
            )
    schema = "entry string, run_number int, table_name string, rule_name string, rows_checked long, violations long"
    warnings_df = literal_table(
        warehouse.spark, [(entry, run, *warning) for warning in warnings], schema
    )
    warning_log(warehouse).replace_partitions(warnings_df.coalesce(1), ["entry"])
