"""Tests that limit field-by-field row copies of plays before they are written."""

import re

from hashmark.operators.curation import curate
from hashmark.plans.silver import PLAYS
from hashmark.sources.feeds import open_archive
from tests.support.disturb import settings
from tests.support.league import carry, write_archive


def test_unique_plays_are_cast_and_parsed_in_one_projection(spark, tmp_path):
    plays = open_archive(
        spark, write_archive(tmp_path, pbp=[carry(1), carry(2), carry(2, 5)])
    )("pbp")
    with settings(spark, {"spark.sql.debug.maxToStringFields": "200"}):
        plan = (
            curate(plays, PLAYS.spec)
            .clean._jdf.queryExecution()
            .optimizedPlan()
            .toString()
        )
    post_join_plan = plan[: plan.index("Join LeftAnti")]
    assert re.search(
        r"try_cast\(yards_gained.* AS drive_time_of_possession_sec", post_join_plan
    )


def test_scan_and_joins_of_unique_plays_fit_codegen_method_limit(spark, tmp_path):
    plays = open_archive(
        spark, write_archive(tmp_path, pbp=[carry(1), carry(2), carry(2, 5)])
    )("pbp")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        execution = curate(plays, PLAYS.spec).clean._jdf.queryExecution()
        code = spark._jvm.PythonSQLUtils.explainString(execution, "codegen")
    stage_id = re.search(r"\*\((\d+)\) BroadcastHashJoin .*LeftAnti", code)[1]
    method_size = int(
        re.search(rf"maxMethodCodeSize:(\d+).*\n\*\({stage_id}\) ", code)[1]
    )
    assert method_size <= int(spark.conf.get("spark.sql.codegen.hugeMethodLimit"))
