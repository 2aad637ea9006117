import pytest

from hashmark.jobs.weekly import run_weekly, write_reports
from hashmark.plans.model import open_model
from hashmark.sources.feeds import open_archive
from tests.support.compare import rows_of, collect_values
from tests.support.disturb import stopped_after_writing
from tests.support.league import carry, write_archive


@pytest.fixture
def location(tmp_path):
    return write_archive(tmp_path / "feeds", pbp=[carry(1), carry(2)])


@pytest.mark.parametrize(
    "choice", [{"report": "kicker_range"}, {"cutoffs": {"kicker": 2}}]
)
def test_rejects_unknown_options_before_refresh(spark, location, warehouse, choice):
    with pytest.raises(ValueError, match="there is no .* 'kicker"):
        run_weekly(open_archive(spark, location), warehouse, 2024, **choice)
    assert not warehouse.has_layer("silver")


def test_failed_refresh_writes_no_reports(spark, location, warehouse):
    with stopped_after_writing("silver/teams"):
        run_weekly(open_archive(spark, location), warehouse, 2024)
    assert not warehouse.has_layer("gold") and not warehouse.has_layer("reports")


def test_writes_only_selected_report_with_custom_cutoff(spark, location, warehouse):
    points_df = write_reports(
        open_model(spark, location), warehouse, 2024, {"rb": 2}, "rb_efficiency"
    )
    assert rows_of(points_df, "report", "label", "through_week") == [
        ("rb_efficiency", "Player R", 1)
    ]
    assert collect_values(
        warehouse.table("reports", "rb_efficiency").read(), "carries"
    ) == [2]
    assert not warehouse.table("reports", "team_epa").exists()
