"""Incrementally rebuild plays by season, with the same result as a full rebuild.

Two kinds of change affect seasons without a new snapshot. Reassigning a team abbreviation to another franchise
affects every season that uses it. Also, the play key does not include the season: if the source lists a play
under two seasons, they are deduplicated together, so a change in one can alter which rows the other retains.
"""

from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_set, explode, expr

from hashmark.operators.curation import clean_rows, get_current_rows
from hashmark.operators.lookups import lookup
from hashmark.plans.silver import PLAYS
from hashmark.plans.star import filter_seasons, build_fact_play
from hashmark.sources.warehouse import Table


@dataclass(frozen=True)
class SeasonManifest:
    """Tracks the games and franchise ids that each season was built with.

    This small table identifies the seasons affected by a change without scanning the plays of other seasons.
    """

    table: Table

    def outdated(self, teams: DataFrame) -> set[int]:
        """Return the seasons whose franchise ids no longer match ``teams``, or whose rebuild did not finish."""
        unfinished = set(self.table.note("unfinished", []))
        if not self.table.exists():
            return unfinished
        stored_ids = (
            self.table.read()
            .selectExpr("season", "team_abbr", "team_id AS built_with")
            .distinct()
        )
        return unfinished | collect_seasons(
            lookup(stored_ids, teams, ["team_abbr"]).filter(
                "built_with IS DISTINCT FROM team_id"
            )
        )

    @contextmanager
    def rebuilding(
        self,
        play_history: DataFrame,
        teams: DataFrame,
        changed_seasons: Collection[int],
    ) -> Iterator[set[int]]:
        """Yield the seasons to rebuild for ``changed_seasons``. They remain ``outdated`` until the block succeeds."""
        seasons = {*changed_seasons, *self.table.note("unfinished", [])}
        self.table.set_note("unfinished", sorted(seasons))
        self._enter(
            get_current_rows(filter_seasons(play_history, seasons), PLAYS.spec),
            teams,
            seasons,
        )

        # Include links that were just removed, since a row previously dropped as a duplicate may now be valid.
        previous_links = self.table.note("links", [])
        links = []
        game_links = _find_linked_seasons(
            self.table.read().filter("game_id IS NOT NULL"), ["game_id"]
        )
        reachable = _find_reachable_seasons(seasons, [*previous_links, *game_links])
        if candidate_seasons := reachable.intersection(
            season for link in game_links for season in link
        ):
            plays = get_current_rows(
                filter_seasons(play_history, candidate_seasons), PLAYS.spec
            )
            links = _find_linked_seasons(
                plays.filter(PLAYS.spec.has_key), PLAYS.spec.cast_keys
            )
        seasons = _find_reachable_seasons(seasons, [*previous_links, *links])

        self.table.set_note("unfinished", sorted(seasons))
        self.table.set_note(
            "links",
            [*(link for link in previous_links if reachable.isdisjoint(link)), *links],
        )
        yield seasons
        self.table.set_note("unfinished", [])

    def _enter(
        self, plays: DataFrame, teams: DataFrame, seasons: Collection[int]
    ) -> None:
        matchups = plays.select("season", "game_id", *PLAYS.team_ids).distinct()
        game_teams = matchups.select(
            "season", "game_id", explode(array(*PLAYS.team_ids)).alias("team_abbr")
        ).distinct()
        self.table.replace_seasons(
            lookup(game_teams, teams.select("team_abbr", "team_id"), ["team_abbr"]),
            seasons,
        )


def build_fact_for_seasons(
    play_history: DataFrame, silver_teams: DataFrame, seasons: Collection[int]
) -> DataFrame:
    """Build ``fact_play`` for ``seasons``, which must include all linked seasons. No other seasons are read."""
    return build_fact_play(
        PLAYS.with_team_ids(
            clean_rows(filter_seasons(play_history, seasons), PLAYS.spec), silver_teams
        )
    )


def collect_seasons(df: DataFrame) -> set[int]:
    """Collect the distinct seasons in ``df``."""
    return {row.season for row in df.select("season").distinct().collect()}


def _find_linked_seasons(df: DataFrame, key_exprs: Sequence[str]) -> list[list[int]]:
    """Return the distinct pairs that link each key's earliest season to every other season containing that key."""
    by_key = df.groupBy(*map(expr, key_exprs)).agg(
        collect_set("season").alias("seasons")
    )
    pairs = by_key.selectExpr(
        "array_min(seasons) AS first", "explode(seasons) AS other"
    ).filter("first != other")
    return [list(pair) for pair in pairs.distinct().collect()]


def _find_reachable_seasons(
    seasons: Iterable[int], links: Sequence[Sequence[int]]
) -> set[int]:
    reachable = set(seasons)
    while (
        frontier := {
            season for link in links if reachable.intersection(link) for season in link
        }
        - reachable
    ):
        reachable |= frontier
    return reachable
