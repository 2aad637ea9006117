"""Tests for joining franchise IDs to plays when the teams table is too large to broadcast."""

import re

from hashmark.plans.silver import PLAYS
from tests.support.compare import rows_of
from tests.support.disturb import LARGE_DATA_CONF, get_final_plan, settings
from tests.support.league import DEFAULT_ROWS, carry, create_feed_df


def test_franchise_id_join_does_not_sort_plays(spark):
    plays = create_feed_df(
        spark, "pbp", [carry(1), carry(2, posteam=None), carry(3, defteam="XXX")]
    )
    with settings(spark, LARGE_DATA_CONF):
        enriched = PLAYS.with_team_ids(
            plays, create_feed_df(spark, "teams", DEFAULT_ROWS["teams"])
        )
        actual = rows_of(enriched, "play_id", "posteam_team_id", "defteam_team_id")
        assert actual == [(1, "01", "02"), (2, None, "02"), (3, "01", None)]
        assert not re.search(r"Sort \[_combination", get_final_plan(enriched))
