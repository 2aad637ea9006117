from hashmark.runtime import broadcast_if_small, configure, fits_broadcast
from tests.support.disturb import settings


def test_broadcast_respects_session_threshold(spark):
    ids = spark.range(100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert fits_broadcast(ids) and not fits_broadcast(spark.range(1000))
        assert broadcast_if_small(ids, most_rows=100) is not ids
        assert broadcast_if_small(ids, most_rows=1000) is ids


def test_configure_preserves_user_config(spark):
    with settings(spark, {"spark.sql.codegen.hugeMethodLimit": "12345"}):
        assert configure(spark).conf.get("spark.sql.codegen.hugeMethodLimit") == "12345"
