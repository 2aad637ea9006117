"""Data dictionary describing the content and grain of each stored table for warehouse users."""

from collections.abc import Sequence
from typing import NamedTuple

from hashmark.plans import silver
from hashmark.plans.players import PLAYER_SEASON_KEYS
from hashmark.sources.feeds import FEEDS


class TableEntry(NamedTuple):
    """A summary of a table's ``content`` and its optional ``grain``: the columns expected to identify a row."""

    content: str
    grain: Sequence[str] = ()

    @property
    def description(self) -> str:
        return (
            f"{self.content}. One row per {', '.join(self.grain)}."
            if self.grain
            else f"{self.content}."
        )


BRONZE = {
    name: TableEntry(
        f"Every snapshot of the {feed.name} feed{f' for {kind}' if kind else ''}, as sent and with lineage"
    )
    for feed in FEEDS.values()
    for name, kind in feed.tables.items()
}
CLEAN = {
    table.name: TableEntry(
        f"The typed and validated rows of the newest {table.feed} snapshots",
        table.spec.keys,
    )
    for table in silver.TABLES.values()
}
QUARANTINES = {
    table.quarantine_name: TableEntry(
        f"The rejected rows of the newest {table.feed} snapshots, uncast and with the reason"
    )
    for table in silver.TABLES.values()
}
GOLD = {
    "fact_play": TableEntry(
        "Every clean play, with the scrimmage and explosive flags",
        silver.PLAYS.spec.keys,
    ),
    "dim_team": TableEntry(
        "Franchises, under the abbreviation that the plays use", ["team_id"]
    ),
    "dim_player": TableEntry(
        "The name, position, biography and draft of every known player", ["player_id"]
    ),
    "dim_game": TableEntry(
        "Played and scheduled games with scores, venue, weather and lines", ["game_id"]
    ),
    "agg_player_game": TableEntry(
        "A player's totals, team shares and rates in a game", ["game_id", "player_id"]
    ),
    "agg_team_game": TableEntry(
        "A team's offense, defense and result in a game", ["game_id", "team_id"]
    ),
    "agg_player_season": TableEntry(
        "A player's season totals and rates, under their latest team",
        PLAYER_SEASON_KEYS,
    ),
    "agg_team_season": TableEntry(
        "A team's season record, totals and rates", ["season", "season_type", "team_id"]
    ),
    "agg_qb_season": TableEntry(
        "The passing and rushing of quarterbacks", PLAYER_SEASON_KEYS
    ),
    "agg_rb_season": TableEntry(
        "The rushing and receiving of running backs", PLAYER_SEASON_KEYS
    ),
    "agg_wr_te_season": TableEntry(
        "The targets, shares and efficiency of receivers and tight ends",
        PLAYER_SEASON_KEYS,
    ),
}
LAYERS = {"bronze": BRONZE, "silver": CLEAN | QUARANTINES, "gold": GOLD}
