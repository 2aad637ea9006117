from hashmark.monitoring.landings import audit_pinned_columns, summarize_play_snapshots
from hashmark.runtime import literal_table
from hashmark.sources.feeds import PARTICIPATION
from tests.support.compare import rows_of
from tests.support.league import DAY_1, DAY_2, create_feed_df, make_play


def test_snapshot_summary_handles_duplicates_and_null_keys(spark):
    plays = [
        make_play(1),
        make_play(1),
        make_play(None, game_id="G2"),
        make_play(1, game_id=None, ingest_date=DAY_2),
    ]
    summary_df = summarize_play_snapshots(create_feed_df(spark, "pbp", plays))
    assert rows_of(summary_df) == [(2024, DAY_1, 3, 1, 2), (2024, DAY_2, 1, 0, 0)]


def test_audit_reports_column_types_and_data_loss_from_casts(spark, raw):
    source_dfs = [
        literal_table(
            spark,
            [(play_id, season, DAY_1) for play_id in play_ids],
            f"{column_ddl}, season int, ingest_date date",
        )
        for column_ddl, season, play_ids in [
            ("play_id int", 2022, [1, None]),
            ("play_id double", 2023, [2.9, 3.0, 1e30]),
        ]
    ]
    for source_df in source_dfs:
        raw.write(PARTICIPATION, source_df)
    assert rows_of(
        audit_pinned_columns(PARTICIPATION, source_dfs, raw.read(PARTICIPATION))
    ) == [
        ("participation", "play_id", 2022, "int", "bigint", 2, 1, 1.0),
        ("participation", "play_id", 2023, "double", "bigint", 3, 2, 5.0),
    ]
