"""Test exactly-once ingestion of text logs that other processes append to and rotate."""

from collections import defaultdict
from pathlib import Path
from random import Random

import pytest

from tallyfleet.plans import log_collection
from tallyfleet.plans.log_collection import load_new_lines
from tallyfleet.schemas import LOG_LINES
from tallyfleet.sources.warehouse import Transaction, Warehouse
from tests.helpers import read_report_rows, rows_of


@pytest.fixture
def folder(tmp_path) -> Path:
    (tmp_path / "logs/m+1 é%20").mkdir(parents=True)
    return tmp_path / "logs/m+1 é%20"


@pytest.fixture
def poll(spark, warehouse, folder):
    """Provide an incremental loader that simulates a restart and returns all ingested lines by log."""

    def run(**options) -> dict[str, list[str]]:
        reopened = Warehouse(spark, warehouse.root.path)
        lines_by_log = defaultdict(list)
        load_new_lines(reopened, str(folder.parent), **options)
        for line in sorted(
            rows_of(reopened.read(LOG_LINES)), key=lambda line: line["line_no"]
        ):
            texts = lines_by_log[str(Path(line["log_path"]).relative_to(folder))]
            texts.append(line["line_text"])
            assert (line["line_no"], line["source_ip"]) == (len(texts), str(folder))
        return lines_by_log

    return run


def append(path: Path, content: bytes) -> None:
    with path.open("ab") as file:
        file.write(content)


def rotate_logs(path: Path, kept: int = 3) -> None:
    log_paths = [path, *(Path(f"{path}.{index}") for index in range(1, kept + 1))]
    for newer, older in reversed(list(zip(log_paths, log_paths[1:]))):
        if newer.exists():
            newer.replace(older)


def test_ingests_appends_split_at_arbitrary_offsets_across_rotations(folder, poll):
    rng = Random(0)
    fragments = ["\n", "\n", "\r\n", "é", "🙂", "same", "\u2028", "x" * 90]
    payloads = {
        f"{n}.log": "".join(rng.choices(fragments, k=150)).encode() for n in range(12)
    }
    offsets = {
        name: sorted(rng.sample(range(len(payload)), 11))
        for name, payload in payloads.items()
    }
    assert poll() == {}
    for step in range(12):
        complete_lines = {}
        for name, payload in payloads.items():
            start, end = [0, *offsets[name], len(payload)][step : step + 2]
            append(folder / name, payload[start:end])
            complete_lines[name] = [
                line.decode() for line in payload[:end].split(b"\n")[:-1]
            ]
            if rng.random() < 0.4:
                rotate_logs(folder / name, kept=4)
        if step % 3 == 2:
            assert poll(range_bytes=50) == {
                name: lines for name, lines in complete_lines.items() if lines
            }


def test_detects_new_file_with_same_prefix_as_rotated_file(folder, poll):
    append(folder / "a.log", b"start\n")
    poll()
    rotate_logs(folder / "a.log")
    append(folder / "a.log", b"start\nmore\nunfinished")
    assert poll() == poll() == {"a.log": ["start", "start", "more"]}


def test_handles_rotation_during_load(folder, poll, monkeypatch):
    def rotate_then_read(ranges):
        rotate_logs(folder / "a.log")
        append(folder / "a.log", b"new\n")
        return original_read_lines(ranges)

    original_read_lines = log_collection.read_lines
    append(folder / "a.log", b"old\n")
    with monkeypatch.context() as patch:
        patch.setattr(log_collection, "read_lines", rotate_then_read)
        assert poll() == {"a.log": ["old"]}
    assert poll() == {"a.log": ["old", "new"]}


def test_crash_before_offset_commit_does_not_duplicate_lines(folder, poll, monkeypatch):
    append(folder / "a.log", b"one\n")
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Transaction, "upsert")
        poll()
    assert poll() == {"a.log": ["one"]}


def test_replaced_file_is_read_from_start_and_reported(folder, poll, tmp_path):
    (folder / "a.log.1").write_bytes(b"oldest\n")
    (folder / "a.log").write_bytes(b"before\n")
    poll()
    # The invalid UTF-8 byte is intentional.
    (folder / "a.log").write_bytes(b"after \xff\n")
    assert poll() == {"a.log": ["oldest", "before", "after \ufffd"]}
    assert [
        log["line_count"] for log in read_report_rows(tmp_path, "replaced_logs")
    ] == [2]
