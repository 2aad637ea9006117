"""Incrementally update the play fact table and player aggregates, rewriting only stale seasons.

A season's plays are rebuilt when its latest snapshot is new or has grown, or a team abbreviation now maps
to a different franchise. Its aggregates are rebuilt in those cases, and also when they contain a stale name,
position or team label. Plays from other seasons are neither read nor written: downstream tables use
small per-season summary tables instead.
"""

from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, struct, to_json, xxhash64

from hashmark.jobs.gold import repartition_by_season, write_gold_tables
from hashmark.operators.snapshots import get_latest_sizes
from hashmark.plans import players, teams
from hashmark.plans.freshness import SOURCES_KEY, is_current, newest_snapshots
from hashmark.plans.model import GOLD_STAGES, Model, open_feeds
from hashmark.plans.seasons import (
    SeasonManifest,
    build_fact_for_seasons,
    collect_seasons,
)
from hashmark.plans.silver import PLAYS, TABLES
from hashmark.plans.star import filter_seasons, build_dim_team
from hashmark.runtime import map_concurrently, run_concurrently
from hashmark.sources.feeds import FeedReader, feeds_as_of
from hashmark.sources.warehouse import Table, Warehouse, create_scratch_warehouse

PLAYER_TABLES = (
    "fact_play",
    "dim_team",
    "dim_player",
    "agg_player_game",
    "agg_player_season",
)
# Per-season play summaries used to build the team dimension and team aggregates.
PLAY_SUMMARIES = {
    "offenses": lambda fact_df: fact_df.select("season", "posteam").distinct(),
    "team_sides": teams.game_totals,
}
SUMMARY_COLUMNS = """
    season season_type player_id player_name position_group team_id team_abbr games pass_plays carries targets
    scrimmage_yards total_tds total_epa target_share
""".split()


class UpdateResult(NamedTuple):
    """The seasons rewritten in the play fact table and in the player aggregates."""

    plays: set[int]
    aggregates: set[int]


class Snapshot(NamedTuple):
    day: date
    rows: int


def read_snapshot_state(warehouse: Warehouse) -> dict[int, Snapshot | None]:
    """Map each stored season to its source snapshot, or to ``None`` if it needs a rebuild.

    The state is stored in the fact table's metadata, so a full refresh discards it along with the data.
    """
    state = warehouse.table("gold", "fact_play").note("snapshots", {})
    return {
        int(season): entry and Snapshot(date.fromisoformat(entry[0]), entry[1])
        for season, entry in state.items()
    }


def clear_snapshot_state(warehouse: Warehouse) -> None:
    """Invalidate the snapshot state so the next update rebuilds every season."""
    if state := read_snapshot_state(warehouse):
        _write_snapshot_state(warehouse, {}, unfinished=state)


def _write_snapshot_state(
    warehouse: Warehouse,
    snapshots: Mapping[int, Snapshot],
    unfinished: Collection[int] = (),
) -> None:
    state = {
        str(season): [day.isoformat(), row_count]
        for season, (day, row_count) in snapshots.items()
    }
    warehouse.table("gold", "fact_play").set_note(
        "snapshots", state | dict.fromkeys(map(str, unfinished))
    )


def update_gold(feeds: FeedReader, warehouse: Warehouse) -> UpdateResult:
    """Run ``update_players``, then rebuild the remaining, much smaller gold tables from its output.

    Silver is not rewritten. Silver tables that fall behind gold are marked stale so nothing is built from them.
    """
    get_latest_snapshots = cache(partial(newest_snapshots, feeds))
    for name, table in warehouse.stored("silver", TABLES).items():
        if not is_current(table, TABLES[name], get_latest_snapshots):
            table.set_note(SOURCES_KEY, None)

    result = update_players(feeds, warehouse)
    model = Model(warehouse.spark, feeds, warehouse.stored("gold", PLAYER_TABLES))
    model = model.using(team_sides=warehouse.table("summaries", "team_sides"))
    for stage in GOLD_STAGES:
        model = write_gold_tables(
            model, warehouse, [name for name in stage if name not in PLAYER_TABLES]
        )
    return result


def update_players(feeds: FeedReader, warehouse: Warehouse) -> UpdateResult:
    """Update ``fact_play``, ``agg_player_game``, ``agg_player_season`` and their dimensions.

    Seasons are marked unfinished before they are rewritten, so a rerun after a failure reprocesses them.
    """
    model = Model(warehouse.spark, feeds)
    latest_snapshots = {
        season: Snapshot(*fields)
        for season, *fields in get_latest_sizes(feeds(PLAYS.feed), ["season"]).collect()
    }
    rebuilt_seasons, _ = run_concurrently(
        warehouse.spark,
        lambda: _update_plays(model, warehouse, latest_snapshots),
        lambda: warehouse.table("gold", "dim_player").replace(model.dim_player),
    )
    result = UpdateResult(
        rebuilt_seasons,
        _update_aggregates(warehouse, latest_snapshots, rebuilt_seasons),
    )
    _write_snapshot_state(warehouse, latest_snapshots)
    return result


def _update_plays(
    model: Model, warehouse: Warehouse, latest_snapshots: Mapping[int, Snapshot]
) -> set[int]:
    """Rewrite stale fact table seasons, then the dependent team dimension. Return the rewritten seasons."""
    fact_table = warehouse.table("gold", "fact_play")
    history_df = model.feed(PLAYS.feed)
    state = read_snapshot_state(warehouse)
    manifest = SeasonManifest(warehouse.table("ledgers", "fact_play"))
    unchanged_seasons = {
        season
        for season, snapshot in latest_snapshots.items()
        if state.get(season) == snapshot
    }
    stale_seasons = (
        {*latest_snapshots, *state} - unchanged_seasons
    ) | manifest.outdated(model.teams)

    def write_summary(name: str) -> None:
        warehouse.table("summaries", name).replace_seasons(
            PLAY_SUMMARIES[name](filter_seasons(fact_table.read(), stale_seasons)),
            stale_seasons,
        )

    if stale_seasons or not state:
        with manifest.rebuilding(
            history_df, model.teams, stale_seasons
        ) as stale_seasons:
            _write_snapshot_state(warehouse, latest_snapshots, unfinished=stale_seasons)
            fact_table.replace_seasons(
                build_fact_for_seasons(history_df, model.teams, stale_seasons),
                stale_seasons,
            )
            map_concurrently(warehouse.spark, write_summary, PLAY_SUMMARIES)
    offenses_df = warehouse.table("summaries", "offenses").read()
    warehouse.table("gold", "dim_team").replace(
        build_dim_team(model.teams, offenses_df)
    )
    return stale_seasons


def _update_aggregates(
    warehouse: Warehouse,
    latest_snapshots: Mapping[int, Snapshot],
    rebuilt_seasons: set[int],
) -> set[int]:
    """Rewrite player aggregates for ``rebuilt_seasons`` and seasons with stale labels. Return the rewritten seasons."""
    fact_table, dim_team, dim_player, game_table, season_table = (
        warehouse.table("gold", name) for name in PLAYER_TABLES
    )
    with_labels = partial(
        players.with_labels, dim_player=dim_player.read(), dim_team=dim_team.read()
    )
    totals_table, stale_seasons = warehouse.table("summaries", "player_games"), set(
        rebuilt_seasons
    )
    if rebuilt_seasons or not totals_table.exists():
        totals_table.replace_seasons(
            repartition_by_season(
                players.aggregate_player_games(
                    filter_seasons(fact_table.read(), rebuilt_seasons)
                )
            ),
            rebuilt_seasons,
        )
    label_digest = _compute_label_digest(dim_player.read(), dim_team.read())
    other_seasons = latest_snapshots.keys() - rebuilt_seasons
    if other_seasons and label_digest != game_table.note("labels"):
        stale_seasons |= _find_seasons_with_stale_labels(
            filter_seasons(game_table.read(), other_seasons), with_labels
        )
    if stale_seasons or not season_table.exists():
        _write_snapshot_state(warehouse, latest_snapshots, unfinished=stale_seasons)
        game_totals_df = filter_seasons(totals_table.read(), stale_seasons)

        def write_aggregate(table: Table, df: DataFrame) -> None:
            table.replace_seasons(
                repartition_by_season(with_labels(players.with_rates(df))),
                stale_seasons,
            )

        run_concurrently(
            warehouse.spark,
            lambda: write_aggregate(game_table, game_totals_df),
            lambda: write_aggregate(
                season_table, players.aggregate_player_seasons(game_totals_df)
            ),
        )
    game_table.set_note("labels", label_digest)
    return stale_seasons


def _compute_label_digest(dim_player: DataFrame, dim_team: DataFrame) -> str:
    """Hash all player and team labels, so aggregates are scanned for stale labels only when the hash changes."""
    player_labels_df = dim_player.select(
        to_json(struct("player_id", *players.PLAYER_LABELS)).alias("entry")
    )
    labels_df = player_labels_df.union(
        dim_team.select(to_json(struct("team_id", "team_abbr")))
    )
    return str(labels_df.agg(bit_xor(xxhash64("entry"))).first()[0])


def _find_seasons_with_stale_labels(
    player_games: DataFrame, with_labels: Callable[[DataFrame], DataFrame]
) -> set[int]:
    labels = struct(*players.PLAYER_LABELS, "team_abbr")
    stored_labels_df = player_games.select(
        "season", "player_id", "team_id", labels.alias("stored_labels")
    ).distinct()
    return collect_seasons(
        with_labels(stored_labels_df).filter(labels != col("stored_labels"))
    )


def incremental_refresh(
    spark: SparkSession, location: str, since: date = date(2026, 9, 29)
) -> DataFrame:
    """Build the player tables as of ``since``, apply all later snapshots, and return player-season aggregates."""
    feeds = open_feeds(spark, location)
    warehouse = create_scratch_warehouse(spark)
    update_players(feeds_as_of(feeds, since), warehouse)
    update_players(feeds, warehouse)
    updated_seasons = [
        season
        for season, snapshot in read_snapshot_state(warehouse).items()
        if snapshot.day > since
    ]
    player_seasons_df = warehouse.table("gold", "agg_player_season").read()
    return player_seasons_df.select(
        *SUMMARY_COLUMNS, col("season").isin(updated_seasons).alias("has_new_snapshot")
    )
