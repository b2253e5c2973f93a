"""Loading a folder of event logs, compressed or not. All log lines are made up for the tests."""

from __future__ import annotations

import json
import os
import random

import pytest
import zstandard

from quarry.context import scratch_dir
from quarry.functions import eventlog as EL
from quarry.plans.eventlog import load_event_folder, read_event_logs

LONG = json.dumps({"Event": "Long", "text": "y" * 21_000_000})
LINES = [
    '{"Event":"A","x":1,"x":2}', "", '{"Event":"B"}\r', '  {"Event":"C"} ', '{"Event":"D","cut":', '{"Event":5}', '{"a":1}', "[1]",
    '{"Event":"E"} {"Event":"F"}', '{"Event":"G"}, {"Event":"H"}', '{"Event":null}', LONG, '{"Event":"Z","t":"a\\nb"}',
]
EVENTS = {1: "A", 3: "B", 4: "C", 12: "Long", 13: "Z"}


@pytest.fixture(scope="module")
def log_dir(spark):
    """The same lines as a plain file, in one compressed stream, in several, and cut off."""
    root = scratch_dir(spark, "logs")
    folder = root.removeprefix("file:") + "/eventlog_v2_app-1"
    os.makedirs(folder)
    data = "\n".join(LINES).encode() + b"\n"
    pack = zstandard.ZstdCompressor(write_checksum=True).compress
    cut = zstandard.ZstdCompressor().compressobj()
    files = {
        "plain.inprogress": data,
        "one.zstd": pack(data),
        "several.zstd": b"".join(pack(data[at : at + 5_000_000]) for at in range(0, len(data), 5_000_000)),
        "no end.zstd": pack(data[:-1]),
        "cut.zstd": cut.compress(data[:32]) + cut.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),  # its writer stopped here
        "empty.zstd": pack(b""),
    }
    for name, content in files.items():
        with open(f"{folder}/{name}", "wb") as file:
            file.write(content)
    return root


def test_same_events_from_plain_and_compressed_files(spark, log_dir):
    target = scratch_dir(spark, "event_table")
    rows = load_event_folder(spark, log_dir, target).collect()
    want = {(name, no, event, LINES[no - 1]) for name in ("plain.inprogress", "one", "several", "no end") for no, event in EVENTS.items()}
    assert {(r.log_file, r.line_no, r.event, r.line) for r in rows} == want | {("cut", 1, "A", LINES[0])}
    assert {r.app_id for r in rows} == {"app-1"}
    rejected = spark.read.parquet(target).where("status != 'event' and log_file = 'one'").collect()
    assert {(r.line_no, r.status) for r in rejected} == {(2, "blank"), (5, "malformed"), (6, "no_event"), (7, "no_event"), (8, "malformed"), (9, "malformed"), (10, "malformed"), (11, "no_event")}


def test_streams_of_many_lines_keep_their_numbers(spark):
    rng = random.Random(1)
    root = scratch_dir(spark, "many_lines")
    os.makedirs(root.removeprefix("file:"))
    written = {}
    for name in ("a", "b", "c"):
        written[name] = ["".join(rng.choices("xyz\r\x00é", k=rng.randrange(40))) for _ in range(rng.choice([1, 25_000]))]
        with open(f"{root.removeprefix('file:')}/{name}.zstd", "wb") as file:
            file.write(zstandard.compress(("\n".join(written[name]) + "\n").encode()))
    rows = read_event_logs(spark, root).collect()
    found = {(r.log_path.rpartition("/")[2], r.line_no): r.line for r in rows}
    assert len(rows) == len(found) and found == {(name, i + 1): line for name, lines in written.items() for i, line in enumerate(lines)}


def test_repeated_keys_and_long_lines_are_events_everywhere(spark):
    lines = spark.createDataFrame([("x/eventlog_v2_a/e", i + 1, line) for i, line in enumerate(LINES)], "log_path string, line_no long, line string")
    assert {r.line_no: r.event for r in EL.events(lines).collect()} == EVENTS
    assert {r.line_no: r.e.Event for r in EL.parse_lines(lines).where("status = 'event'").collect()} == EVENTS
    end = '{"Event":"SparkListenerTaskEnd","Stage ID":3,"Stage ID":4,"Task Info":{"Task ID":9,"Failed":false}}'
    task = EL.task_ends(EL.events(spark.createDataFrame([("p", 1, end)], "log_path string, line_no long, line string"))).first()
    assert (task.stage_id, task.task_id, task.failed) == (4, 9, False)
