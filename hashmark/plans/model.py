"""Every silver and gold table by name, read from a warehouse where stored and derived otherwise."""

from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import cache, partial, wraps
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from hashmark.operators.curation import clean_rows
from hashmark.plans import players, silver, star, teams
from hashmark.plans.freshness import is_current, newest_snapshots
from hashmark.runtime import configure, map_concurrently, materialize, run_concurrently
from hashmark.sources.feeds import FeedReader, open_archive, feeds_as_of
from hashmark.sources.warehouse import Table, Warehouse

# The gold tables in building order. Those of one stage do not depend on each other.
GOLD_STAGES = (
    ("fact_play", "dim_team", "dim_player", "dim_game"),
    ("agg_player_game", "agg_team_game"),
    ("agg_player_season", "agg_team_season"),
    ("agg_qb_season", "agg_rb_season", "agg_wr_te_season"),
)
GOLD_TABLES = [name for stage in GOLD_STAGES for name in stage]


def _table(stored_as: str | None = None) -> Callable:
    """Declare a table. A stored one of that name, or of the name ``stored_as``, takes its place."""

    def declare(derive: Callable[["Model"], DataFrame]) -> property:
        @wraps(derive)
        def read_or_derive(model: "Model") -> DataFrame:
            def build() -> DataFrame:
                stored = model._usable(stored_as) or model._usable(derive.__name__)
                return stored.read() if stored else derive(model)

            return model._once(derive.__name__, build)

        return property(read_or_derive)

    return declare


class Model:
    """The football model over some feeds. ``seasons`` limits the gold tables that are derived.

    Stored silver tables named in ``unverified`` are used only if they came from the feeds' newest snapshots.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: FeedReader,
        stored: Mapping[str, Table] | None = None,
        seasons: Collection[int] | None = None,
        unverified: Collection[str] = (),
    ) -> None:
        self.spark = configure(spark)
        self.feed = feed
        self.stored = stored or {}
        self.seasons = seasons
        self.unverified = unverified
        self._snapshots = cache(partial(newest_snapshots, feed))
        self._frames: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    def using(self, **tables: Table) -> Self:
        """The same model with some more tables taken from storage."""
        return type(self)(
            self.spark,
            self.feed,
            {**self.stored, **tables},
            self.seasons,
            self.unverified,
        )

    def tables(self, *names: str) -> list[DataFrame]:
        """Several tables at once. Those that take Spark jobs to derive are derived side by side."""
        return map_concurrently(self.spark, partial(getattr, self), names)

    def _usable(self, name: str | None) -> Table | None:
        stored = self.stored.get(name)
        if (
            stored
            and name in self.unverified
            and not is_current(stored, silver.TABLES[name], self._snapshots)
        ):
            return None
        return stored

    def _once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            if name not in self._frames:
                self._frames[name] = build()
        return self._frames[name]

    def _clean(self, table: silver.SilverTable) -> DataFrame:
        def clean() -> DataFrame:
            return clean_rows(self.feed(table.feed), table.spec)

        if not table.team_ids:
            return clean()
        return table.with_team_ids(
            *run_concurrently(self.spark, clean, lambda: self.teams)
        )

    @_table()
    def teams(self) -> DataFrame:
        return materialize(self._clean(silver.TEAMS))

    @_table()
    def players(self) -> DataFrame:
        return self._clean(silver.PLAYERS)

    @_table()
    def plays(self) -> DataFrame:
        return self._clean(silver.PLAYS)

    @_table()
    def games(self) -> DataFrame:
        return self._clean(silver.GAMES)

    @_table()
    def participation(self) -> DataFrame:
        return self._clean(silver.PARTICIPATION)

    @_table()
    def tracking(self) -> DataFrame:
        return self._clean(silver.TRACKING)

    @_table()
    def charting(self) -> DataFrame:
        return self._clean(silver.CHARTING)

    @_table()
    def fact_play(self) -> DataFrame:
        return star.build_fact_play(star.filter_seasons(self.plays, self.seasons))

    @_table()
    def dim_team(self) -> DataFrame:
        return star.build_dim_team(*self.tables("teams", "fact_play"))

    @_table()
    def dim_player(self) -> DataFrame:
        return star.build_dim_player(self.players)

    @_table()
    def dim_game(self) -> DataFrame:
        return star.build_dim_game(star.filter_seasons(self.games, self.seasons))

    @_table(stored_as="agg_player_game")
    def player_roles(self) -> DataFrame:
        """``agg_player_game`` for callers that need only the measures of the three roles."""
        return players.aggregate_roles(self.fact_play)

    @_table(stored_as="agg_player_game")
    def player_games(self) -> DataFrame:
        """``agg_player_game`` for callers that need neither its rates nor its labels."""
        return players.aggregate_player_games(self.fact_play)

    @_table(stored_as="agg_player_season")
    def player_seasons(self) -> DataFrame:
        """``agg_player_season`` for callers that need no labels."""
        return players.with_rates(players.aggregate_player_seasons(self.player_games))

    @_table()
    def agg_player_game(self) -> DataFrame:
        totals, dim_player, dim_team = self.tables(
            "player_games", "dim_player", "dim_team"
        )
        return players.with_labels(players.with_rates(totals), dim_player, dim_team)

    @_table()
    def agg_player_season(self) -> DataFrame:
        return players.with_labels(
            *self.tables("player_seasons", "dim_player", "dim_team")
        )

    @_table()
    def agg_qb_season(self) -> DataFrame:
        return players.VIEWS["agg_qb_season"].of(self.agg_player_season)

    @_table()
    def agg_rb_season(self) -> DataFrame:
        return players.VIEWS["agg_rb_season"].of(self.agg_player_season)

    @_table()
    def agg_wr_te_season(self) -> DataFrame:
        return players.VIEWS["agg_wr_te_season"].of(self.agg_player_season)

    @_table(stored_as="agg_team_game")
    def team_sides(self) -> DataFrame:
        """``agg_team_game`` for callers that need only the measures of offense and defense."""
        return teams.game_totals(self.fact_play)

    @_table(stored_as="agg_team_game")
    def team_games(self) -> DataFrame:
        """``agg_team_game`` for callers that need neither its rates nor its labels."""
        return teams.with_outcome(*self.tables("team_sides", "dim_game"))

    @_table(stored_as="agg_team_season")
    def team_side_seasons(self) -> DataFrame:
        """``agg_team_season`` for callers that need only the games and the rates of offense and defense."""
        return teams.aggregate_sides_by_season(self.team_sides)

    @_table()
    def agg_team_game(self) -> DataFrame:
        return teams.build_game_statistics(*self.tables("team_games", "dim_team"))

    @_table()
    def agg_team_season(self) -> DataFrame:
        return teams.build_season_statistics(*self.tables("team_games", "dim_team"))


def open_feeds(spark: SparkSession, location: str) -> FeedReader:
    """The feeds at ``location``: a warehouse's bronze tables, or a folder of ``<feed>.parquet`` histories."""
    warehouse = Warehouse(configure(spark), location)
    return (
        warehouse.feed
        if warehouse.has_layer("bronze")
        else open_archive(spark, location)
    )


def open_model(spark: SparkSession, location: str) -> Model:
    """The model over the feeds at ``location``, using the gold and the current silver tables stored there."""
    warehouse = Warehouse(spark, location)
    layers = {"silver": silver.TABLES, "gold": GOLD_TABLES}
    stored = {
        name: table
        for layer, names in layers.items()
        for name, table in warehouse.stored(layer, names).items()
    }
    return Model(spark, open_feeds(spark, location), stored, unverified=silver.TABLES)


def model_as_of(spark: SparkSession, location: str, day: date) -> Model:
    """Every table as it stood at the end of ``day``, rebuilt from the snapshots taken until then."""
    return Model(spark, feeds_as_of(open_feeds(spark, location), day))
