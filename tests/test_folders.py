"""Tests for reading, writing, backing up and restoring folders of files."""

import random
import zlib
from collections import defaultdict
from pathlib import Path

import pytest

from candlemill.filesystem import FileSystem
from candlemill.plans import folder_backup
from candlemill.plans.backup import SnapshotError
from candlemill.queries.files import backup_and_restore_folder
from candlemill.schemas import TEXT_LINES
from candlemill.session import with_settings
from candlemill.sources.inputs import Inputs
from candlemill.sources.text_files import TextFiles, write_text_files
from tests.builders import (
    at,
    inject_task_failure,
    file_lines,
    make_df,
    read_files,
    collect_sorted,
    write_files,
)

TEXTS = {
    "a.csv": "one\r\n\n  two \rmore\n",
    "b c+%=é 09:30.gz": "期權\n",
    "_blank": "\n",
    ".long": "".join(f"line {n}\n" for n in range(1000)),
}
EVENING = at("2024-01-10 18:00")


@pytest.fixture
def lines(spark):
    with with_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield make_df(spark, file_lines(TEXTS)[::-1], TEXT_LINES)


def fail(*_):
    raise OSError("planned failure")


def test_plain_files_round_trip(spark, tmp_path, lines):
    folder = str(tmp_path / "new 100% folder")
    write_text_files(lines, folder, in_parts=False)
    assert read_files(folder) == TEXTS
    assert collect_sorted(TextFiles(spark, folder).lines()) == collect_sorted(lines)


def test_multipart_outputs_use_same_layout_regardless_of_size(spark, tmp_path, lines):
    write_text_files(lines, str(tmp_path))
    outputs = {name: read_files(tmp_path / name) for name in TEXTS}

    assert (
        all("_PARTS" in parts for parts in outputs.values())
        and len(outputs[".long"]) > 5
    )
    assert {name: "".join(parts.values()) for name, parts in outputs.items()} == TEXTS
    assert collect_sorted(TextFiles(spark, str(tmp_path)).lines()) == collect_sorted(
        lines
    )


@pytest.mark.parametrize("split_bytes", [3, 20_000])
def test_lines_are_independent_of_split_boundaries(spark, tmp_path, split_bytes):
    contents = {
        "empty": "",
        "unended": "ab\n\ncd\nefgh",
        "blank first": "\n \n\nx\ny\n",
    }
    if split_bytes > 100:
        contents["long lines"] = " " * 70_000 + "\n\n" + "x" * 50_000 + "\ny"
    files = TextFiles(spark, write_files(tmp_path, contents), split_bytes=split_bytes)

    assert collect_sorted(files.lines()) == sorted(file_lines(contents))
    leading_lines = set(collect_sorted(files.leading_lines()))
    assert {
        row for row in file_lines(contents) if row[1] == 1 or "x" in row[2]
    } <= leading_lines
    assert leading_lines <= set(file_lines(contents))


def test_failed_write_or_commit_leaves_no_output_and_retry_succeeds(
    tmp_path, lines, monkeypatch
):
    folder = str(tmp_path / "files")
    with pytest.raises(Exception, match="planned failure"):
        write_text_files(inject_task_failure(lines, "line_no = 999"), folder)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="planned failure"
    ):
        patch.setattr(FileSystem, "move", fail)
        write_text_files(lines, folder)
    assert not list(tmp_path.iterdir())

    write_text_files(lines, folder, in_parts=False)
    assert read_files(folder) == TEXTS


def test_write_rejects_overwrite_and_path_traversal(spark, tmp_path, lines):
    with pytest.raises(FileExistsError):
        write_text_files(lines, write_files(tmp_path / "folder", {"kept": "old\n"}))
    with pytest.raises(Exception, match="does not lie within the folder"):
        write_text_files(
            make_df(spark, [("../../folder/kept", 1, "new")], TEXT_LINES),
            f"{tmp_path}/new",
        )
    assert read_files(tmp_path) == {"folder/kept": "old\n"}


def test_backup_and_restore_preserve_arbitrary_bytes(spark, tmp_path):
    source_dir = write_files(
        tmp_path / "data", {**TEXTS, "a/_b/.c": "", "_SUCCESS": "no line feed"}
    )
    Path(source_dir, "large.bin").write_bytes(random.Random(1).randbytes(2_500_000))
    backup_dir = folder_backup.backup_folder(
        spark, source_dir, str(tmp_path / "backups"), EVENING
    )
    folder_backup.restore_folder(spark, backup_dir, str(tmp_path / "restored"))

    originals = {
        str(p.relative_to(source_dir)): p.read_bytes()
        for p in Path(source_dir).rglob("*")
        if p.is_file()
    }
    assert all(
        (tmp_path / "restored" / path).read_bytes() == data
        for path, data in originals.items()
    )
    assert collect_sorted(
        folder_backup.compute_folder_checksums(spark, str(tmp_path / "restored"))
    ) == sorted((path, len(data), zlib.crc32(data)) for path, data in originals.items())


def test_backup_is_atomic_and_never_overwritten(spark, tmp_path, monkeypatch):
    source_dir = write_files(tmp_path / "data", TEXTS)
    backup_root = tmp_path / "backups"
    with pytest.raises(FileNotFoundError):
        folder_backup.backup_folder(
            spark, f"{source_dir}/missing", str(backup_root), EVENING
        )
    folder_backup.backup_folder(spark, source_dir, str(backup_root), EVENING)
    with pytest.raises(FileExistsError):
        folder_backup.backup_folder(spark, source_dir, str(backup_root), EVENING)
    monkeypatch.setattr(FileSystem, "move", fail)
    with pytest.raises(OSError, match="planned failure"):
        folder_backup.backup_folder(
            spark, source_dir, str(backup_root), at("2024-01-11 18:00")
        )
    assert [path.name for path in backup_root.iterdir()] == [
        "data_backup_20240110_180000"
    ]


@pytest.mark.parametrize(
    "damage", ["cut short", "of another backup", "without its manifest"]
)
def test_restore_of_corrupt_backup_fails_without_output(spark, tmp_path, damage):
    def create_backup(name, text):
        source_dir = write_files(tmp_path / name, {"file": text})
        return Path(
            folder_backup.backup_folder(
                spark, source_dir, f"{source_dir} backups", EVENING
            )
        )

    backup_dir = create_backup("data", "this")
    if damage == "cut short":
        for part in (backup_dir / "chunks").glob("part-*"):
            part.write_bytes(part.read_bytes()[:-20])
    elif damage == "of another backup":
        (backup_dir / "chunks").rename(tmp_path / "own chunks")
        (create_backup("other", "that") / "chunks").rename(backup_dir / "chunks")
    else:
        (backup_dir / "manifest").rename(tmp_path / "manifest")

    with pytest.raises(SnapshotError):
        folder_backup.restore_folder(spark, str(backup_dir), str(tmp_path / "restored"))
    assert not (tmp_path / "restored").exists()


def test_archived_folders_are_restored_byte_for_byte(spark, data_folder):
    inputs = Inputs(spark, data_folder)
    contents = defaultdict(bytes)
    for table in ("minute_csv_lines", "legacy_folder_lines"):
        for name, _, text in collect_sorted(inputs.table(table)):
            contents[f"{table}/{name}"] += f"{text}\n".encode()
    for name, body in collect_sorted(inputs.table("category_files").dropna()):
        contents[f"category_files/{name}"] = body.encode()

    assert collect_sorted(backup_and_restore_folder(spark, data_folder)) == sorted(
        (path, "data_backup_20260630_180000", len(data), zlib.crc32(data))
        for path, data in contents.items()
    )
