import pytest

from hashmark.runtime import files
from tests.support.disturb import stopped_inside_note


@pytest.fixture
def note(spark, tmp_path):
    files.write_text(spark, str(tmp_path / "note"), "first")
    return tmp_path / "note"


def test_interrupted_write_preserves_previous_content(spark, note):
    with stopped_inside_note("note"):
        files.write_text(spark, str(note), "second")
    assert files.read_text(spark, str(note)) == "first"


def test_new_content_survives_crash_between_delete_and_rename_and_second_crash(
    spark, note
):
    note.rename(f"{note}.draft")
    assert files.read_text(spark, str(note)) == "first"
    with stopped_inside_note("note"):
        files.write_text(spark, str(note), "second")
    assert files.read_text(spark, str(note)) == "first"


def test_empty_file_raises_instead_of_being_treated_as_missing(spark, note):
    note.write_text("")
    with pytest.raises(OSError, match="incomplete"):
        files.read_text(spark, str(note))
