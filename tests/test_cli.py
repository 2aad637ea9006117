"""End-to-end CLI tests covering the weekly workflow, from initial landing to reporting."""

import shlex
import shutil

import pytest

from hashmark.cli import main
from tests.support.compare import rows_of
from tests.support.league import DAY_1, DAY_2, carry, write_archive


def run_cli(line):
    main(shlex.split(line))


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Refresh a warehouse, update it with a corrected snapshot, and return the base directory."""
    base_dir = tmp_path_factory.mktemp("cli")
    write_archive(
        base_dir / "monday", pbp=[carry(1, 3), carry(2, 20, rusher_player_id="W")]
    )
    write_archive(
        base_dir / "tuesday", pbp=[carry(1, 4), carry(2, 20, rusher_player_id="W")]
    )
    run_cli(
        f"land --source {base_dir}/monday --target {base_dir}/lake --run-date {DAY_1}"
    )
    run_cli(f"refresh --target {base_dir}/lake --warehouse {base_dir}/store")
    run_cli(
        f"land --source {base_dir}/tuesday --target {base_dir}/lake --run-date {DAY_2} --datasets pbp"
    )
    run_cli(f"ingest --target {base_dir}/lake --warehouse {base_dir}/store")
    run_cli(f"update --warehouse {base_dir}/store")
    return base_dir


def test_sql_runs_query_from_file(spark, home, tmp_path):
    (tmp_path / "backs.sql").write_text(
        "SELECT player_id, rushing_yards FROM agg_rb_season WHERE season = :season;"
    )
    run_cli(
        f"sql --location {home}/store --sql-file {tmp_path}/backs.sql --parameter season=2024 --out {tmp_path}/out"
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/out")) == [("R", 4)]


def test_scatter_accepts_ad_hoc_query(spark, home, tmp_path):
    axes = "--x yards_gained --y play_id --invert-y --labels NW NE SW SE --volume yards_gained"
    run_cli(
        f"scatter --location {home}/store --sql 'FROM fact_play' {axes} --out {tmp_path}/out --format json"
    )
    assert rows_of(spark.read.json(f"{tmp_path}/out"), "draw_order", "quadrant") == [
        (1, "NW"),
        (2, "SE"),
    ]


@pytest.mark.parametrize(
    ("line", "printed"),
    [
        ("query division_standings --location {home}/store", "division_rank"),
        (
            f"query restated_player_totals --location {{home}}/store --parameter day={DAY_1}",
            "rushing_yards",
        ),
        (
            "weekly --warehouse {home}/store --season 2024 --no-refresh --report rb_efficiency --cutoff rb=1",
            "Player R",
        ),
        (
            "land --source {home}/monday --target {home}/lake --seasons 2010 --dry-run",
            "skipped",
        ),
        (
            f"sql --location {{home}}/store --as-of {DAY_1} --sql 'SELECT sum(yards_gained) FROM fact_play'",
            "23",
        ),
        ("silver --warehouse {home}/store --tables teams", "clean_rows"),
        (
            "gold --source {home}/monday --warehouse {home}/other --seasons 2024",
            "agg_team_season",
        ),
        (
            "reconcile --location {home}/store --published {home}/monday/player_stats.parquet",
            "only_plays",
        ),
    ],
)
def test_commands_print_results(home, capsys, line, printed):
    run_cli(line.format(home=home))
    assert printed in capsys.readouterr().out


def test_publish_registers_tables_in_catalog(spark, home):
    run_cli(f"publish --warehouse {home}/store --database-prefix cli_")
    assert rows_of(spark.table("cli_bronze.pbp").groupBy("ingest_date").count()) == [
        (DAY_1, 2),
        (DAY_2, 2),
    ]


def test_stream_reads_from_bronze(spark, home):
    run_cli(f"stream team_efficiency --warehouse {home}/store")
    efficiency_df = spark.read.parquet(f"{home}/store/live/team_efficiency")
    assert rows_of(efficiency_df, "side", "snapshot_date", "plays") == [
        ("def", DAY_2, 2),
        ("off", DAY_2, 2),
    ]


@pytest.mark.parametrize(
    ("line", "message"),
    [
        (
            "land --source {home}/monday --target {home}/lake --datasets injuries",
            "could not land injuries",
        ),
        (
            "query season_leaders --location {home}/store --parameter top=3",
            "no parameter 'top'; it takes size",
        ),
        (
            "query missed_run_alert --location {home}/store --fail-if 'days_stale > 0'",
            "holds for 3 of the rows",
        ),
        (
            "sql --location {home}/store --sql 'FROM injuries'",
            "TABLE_OR_VIEW_NOT_FOUND",
        ),
    ],
)
def test_failed_command_exits_with_error_message(home, line, message):
    with pytest.raises(SystemExit, match=message):
        run_cli(line.format(home=home))


@pytest.mark.parametrize(
    "line",
    [
        "land --source feeds",
        "weekly --warehouse store --report kicker_range",
        "sql",
        "",
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit, match="2"):
        run_cli(line)


def test_gold_after_update_does_not_revert_to_stale_silver(spark, home, tmp_path):
    run_cli(f"gold --warehouse {home}/store")
    run_cli(
        f"sql --location {home}/store --sql 'SELECT yards_gained FROM gold.fact_play' --out {tmp_path}/out"
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/out")) == [(4,), (20,)]


def test_update_detects_rebuilt_snapshot_with_same_date_and_row_count(
    spark, home, tmp_path
):
    for folder in ("lake", "store"):
        shutil.copytree(home / folder, tmp_path / folder)
    source = write_archive(tmp_path / "again", pbp=[carry(1, 5), carry(2, 21)])
    run_cli(
        f"land --source {source} --target {tmp_path}/lake --run-date {DAY_2} --datasets pbp"
    )
    run_cli(
        f"rebuild --target {tmp_path}/lake --warehouse {tmp_path}/store --tables pbp"
    )
    run_cli(f"update --warehouse {tmp_path}/store")
    run_cli(
        f"sql --location {tmp_path}/store --sql 'SELECT rushing_yards FROM agg_rb_season' --out {tmp_path}/out"
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/out")) == [(26,)]
