import pytest

from hashmark.runtime import map_concurrently


def test_preserves_result_order_and_propagates_job_group(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "refresh")
    try:
        results = map_concurrently(
            spark,
            lambda item: (item, context.getLocalProperty("spark.jobGroup.id")),
            range(20),
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert results == [(item, "refresh") for item in range(20)]


def test_error_is_raised_after_other_actions_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda item: finished.append(1 / item), range(30))
    assert len(finished) == 29
