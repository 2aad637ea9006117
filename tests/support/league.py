"""Row factories for a synthetic league. Unspecified columns default to null."""

import os
from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession

from hashmark.plans.silver import PLAY_FLAGS
from hashmark.sources.feeds import FEEDS

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])
ALL_FEEDS = (*FEEDS, "laterals", "player_stats")
DAY_1 = date(2024, 9, 9)
DAY_2 = date(2024, 9, 10)
DAY_3 = date(2024, 9, 16)
GAME_DEFAULTS = {"game_id": "G1", "season": 2024, "week": 1, "ingest_date": DAY_1}


def make_play(play_id: float | None, **values) -> dict:
    """Build a play row. By default, AAA has possession at home against BBB and every flag is 0."""
    teams = {"home_team": "AAA", "away_team": "BBB", "posteam": "AAA", "defteam": "BBB"}
    defaults = {
        "season_type": "REG",
        "game_date": "2024-09-08",
        "yards_gained": 0,
        "epa": 0.0,
    }
    return {
        **dict.fromkeys(PLAY_FLAGS, 0),
        **GAME_DEFAULTS,
        **teams,
        **defaults,
        "play_id": play_id,
        **values,
    }


def carry(play_id: float | None, yards: float = 3, **values) -> dict:
    """Build a play row for a designed run by player R."""
    defaults = {
        "play_type": "run",
        "rush": 1,
        "rusher_player_id": "R",
        "yards_gained": yards,
        "rushing_yards": yards,
    }
    return make_play(play_id, **{**defaults, **values})


def make_game(**values) -> dict:
    """Build a game row. By default, AAA beats BBB 24-17 at home."""
    schedule = {"game_type": "REG", "gameday": "2024-09-08", "gametime": "13:00"}
    return {
        **GAME_DEFAULTS,
        **schedule,
        "home_team": "AAA",
        "away_team": "BBB",
        "home_score": 24,
        "away_score": 17,
        **values,
    }


def make_team(abbreviation: str | None, team_id: str | None, **values) -> dict:
    return {
        "team_abbr": abbreviation,
        "team_id": team_id,
        "ingest_date": DAY_1,
        **values,
    }


def player(player_id: str | None, position: str, **values) -> dict:
    defaults = {
        "gsis_id": player_id,
        "display_name": f"Player {player_id}",
        "ingest_date": DAY_1,
    }
    return {**defaults, "position": position, "position_group": position, **values}


DEFAULT_ROWS = {
    "schedules": [make_game()],
    "teams": [make_team("AAA", "01"), make_team("BBB", "02")],
    "players": [player("Q", "QB"), player("R", "RB"), player("W", "WR")],
}


def create_feed_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table from the rows using the named feed's full schema."""
    return pa.Table.from_pylist(
        list(rows), parquet.read_schema(DATA_DIR / "sf0.001" / f"{name}.parquet")
    )


def create_feed_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_feed_table(name, rows)).coalesce(1)


def write_archive(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write every feed to Parquet. Omitted feeds use their ``DEFAULT_ROWS``, or are empty if they have none."""
    folder.mkdir(exist_ok=True)
    for name in ALL_FEEDS:
        parquet.write_table(
            create_feed_table(name, (DEFAULT_ROWS | rows).get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)
