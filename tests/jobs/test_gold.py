from hashmark.jobs.gold import write_gold_tables
from hashmark.plans.model import Model


def test_multi_partition_aggregate_writes_one_file_per_small_season(spark, warehouse):
    source_table = warehouse.table("work", "spread")
    source_table.replace(
        spark.range(400)
        .selectExpr("id", "int(2020 + id % 4) AS season")
        .repartition(8, "id")
    )
    model = Model(spark, warehouse.feed, {"agg_player_game": source_table})
    gold_df = write_gold_tables(model, warehouse, ["agg_player_game"]).agg_player_game
    assert (gold_df.count(), len(gold_df.inputFiles())) == (400, 4)
