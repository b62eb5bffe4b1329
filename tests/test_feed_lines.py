"""Parsing delivery lines with the declared schemas; rejects kept verbatim."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from cellshare.plans.archive import FEED_DAY_ARCHIVE_SQL, feed_day_archive
from cellshare.sources.feed_lines import (
    flow_lines,
    position_lines,
    read_drop_directory,
    rejected_lines,
)
from cellshare.sources.schemas import FEED_LINES
from tests.compare import assert_same_rows

# Made-up delivery lines for the test, one case per line.
POSITION_FILE = [
    "arrival_time,user_id,cell_id",
    "2024-03-04 10:00:00,u1,C1",
    "2024-03-04 10:00:00.5,u1,C1\r",
    '2024-03-04 10:00:01,"u,2","a ""q"""',
    "2024-03-04 10:00:02,,",
    "",
    "\r",
    "   ",
    "2024-02-30 10:00:00,u1,C1",
    "2024-03-04T10:00:00Z,u1,C1",
    "2024-03-04 10:00:00.1234567,u1,C1",
    " 2024-03-04 10:00:00,u1,C1",
    "2024-03-04 10:00:00,u1",
    "2024-03-04 10:00:00,u1,C1,extra",
    '2024-03-04 10:00:00,"u1,C1',
    "2024-03-04 24:00:00,u1,C1",
]

FLOW_FILE = [
    "flow_start_time,flow_end_time,flow_id,user_id,bytes",
    "2024-03-04 10:00:00,2024-03-04 10:10:00,f1,u1,100",
    "2024-03-04 10:00:00,2024-03-04 09:10:00,f2,u1,-5",
    "2024-03-04 10:00:00,2024-03-04 10:10:00,,,",
    "2024-03-04 10:00:00,2024-03-04 10:10:00,f3,u1,+5",
    "2024-03-04 10:00:00,2024-03-04 10:10:00,f3,u1,1.5",
    "2024-03-04 10:00:00,2024-03-04 10:10:00,f3,u1,9223372036854775808",
    "2024-03-04 10:00:00,2024-03-04 10:10:00,f3,u1,9223372036854775807",
    "2024-03-04 10:00:00,,f4,u1,5",
]


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, FEED_LINES)


def test_position_lines(spark):
    lines = _lines(spark, {"cp_20240304_1000_n000.csv": POSITION_FILE, "CP_20240304_1000.csv": POSITION_FILE})
    got = sorted(position_lines(lines).collect(), key=lambda r: (r.arrival_time, r.user_id or ""))
    assert [(r.arrival_time, r.user_id, r.cell_id) for r in got] == [
        (dt.datetime(2024, 3, 4, 10, 0), "u1", "C1"),
        (dt.datetime(2024, 3, 4, 10, 0, 0, 500000), "u1", "C1"),
        (dt.datetime(2024, 3, 4, 10, 0, 1), "u,2", 'a "q"'),
        (dt.datetime(2024, 3, 4, 10, 0, 2), None, None),
    ]
    assert {r.source_file for r in got} == {"cp_20240304_1000_n000.csv"}


def test_flow_lines(spark):
    lines = _lines(spark, {"flow_20240304_1000_n000.csv": FLOW_FILE, "flow_20240304_1000_n000.csv.tmp": FLOW_FILE})
    got = {(r.flow_id, r.bytes) for r in flow_lines(lines).collect()}
    assert got == {("f1", 100), ("f2", -5), (None, None), ("f3", 9223372036854775807)}


def test_rejects_account_for_every_other_line(spark):
    files = {"cp_20240304_1000_n000.csv": POSITION_FILE, "flow_20240304_1000_n000.csv": FLOW_FILE}
    lines = _lines(spark, files)
    rejected = rejected_lines(lines).collect()
    accepted = position_lines(lines).count() + flow_lines(lines).count()
    blank = sum(1 for ls in files.values() for i, x in enumerate(ls) if i > 0 and x.rstrip("\r") == "")
    total = sum(len(ls) for ls in files.values())
    assert len(rejected) + accepted + blank + len(files) == total
    assert any(r.line == "   " for r in rejected)


def test_read_drop_directory_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="cellshare-drop-")
    with open(os.path.join(folder, "cp_20240304_1000_n000.csv"), "w", newline="") as f:
        f.write("\n".join(POSITION_FILE) + "\n")
    lines = read_drop_directory(spark, folder)
    got = sorted((r.line_no, r.line) for r in lines.collect())
    assert got == [(i + 1, x) for i, x in enumerate(POSITION_FILE)]


def test_line_numbers_of_files_read_in_splits(spark, tmp_path):
    lines = [f"line {i}" + "x" * (i % 90) + "\r" * (i % 2) for i in range(6000)] + ["", "end"]
    (tmp_path / "cp_a.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "cp_b.csv").write_bytes(b"one\n\ntwo\n")
    (tmp_path / "cp_c.csv").write_bytes(b"")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        read = read_drop_directory(spark, str(tmp_path))
        assert read.rdd.getNumPartitions() > 20
        found = {(r.file_name, r.line_no): r.line for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found == {("cp_a.csv", i + 1): x for i, x in enumerate(lines)} | {
        ("cp_b.csv", 1): "one", ("cp_b.csv", 2): "", ("cp_b.csv", 3): "two"
    }


def test_day_archives_match_sql(spark, sf0001, odd):
    for base in (sf0001, odd):
        assert_same_rows(feed_day_archive(spark, base), base, FEED_DAY_ARCHIVE_SQL)
