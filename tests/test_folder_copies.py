"""Tests for recursive folder copies. File names and contents are synthetic."""

from pathlib import Path
from unittest import mock

import pytest

from clicktrail.sources.files import copy_folder
from clicktrail.sources.storage import Location

VISIBLE_FILES = {
    "a é+1 [b] 100%.bin": bytes(range(256)) * 9,
    "table/split=x/part": b"rows",
    "table/empty": b"",
    "old2": b"2",
}
HIDDEN_FILES = {
    "table/_SUCCESS": b"",
    "table/_schema.json": b"{}",
    "_drafts/_PUBLISHED": b"",
    "_drafts/text": b"draft",
}
EXCLUDED_FILES = {
    "old/part": b"1",
    "old/_schema.json": b"{}",
    "table/it's lost": b"lost",
}


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    files = (
        path for path in folder.rglob("*") if path.is_file() and path.suffix != ".crc"
    )
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}


@pytest.mark.parametrize(
    ("range_bytes", "through_application"),
    [(1_000, HIDDEN_FILES), (1_000_000, VISIBLE_FILES | HIDDEN_FILES)],
    ids=["large", "small"],
)
def test_copy_is_complete_and_uses_executors_for_large_folders(
    spark, tmp_path, range_bytes, through_application
):
    source = tmp_path / "from [é] 1%"
    target = tmp_path / "to [é] 2%"
    files = VISIBLE_FILES | HIDDEN_FILES | EXCLUDED_FILES
    for path, content in files.items():
        (source / path).parent.mkdir(parents=True, exist_ok=True)
        (source / path).write_bytes(content)
    with mock.patch.object(
        Location, "copy_to", autospec=True, side_effect=Location.copy_to
    ) as copy_spy:
        copy_folder(
            Location(spark, str(source)),
            Location(spark, str(target)),
            ["old", "table/it's lost"],
            range_bytes,
        )
    assert read_folder_contents(target) == VISIBLE_FILES | HIDDEN_FILES
    assert read_folder_contents(source) == files
    assert {call.args[0].path for call in copy_spy.call_args_list} == {
        str(source / path) for path in through_application
    }
