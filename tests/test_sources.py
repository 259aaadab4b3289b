import datetime as dt
import os
import tempfile

import pytest

from rillet.operators import files as FO
from rillet.plans import jobs
from rillet.sources.files import read_files
from rillet.sources.topics import TOPIC_FRAME_SCHEMA


def test_read_files_feeds_line_operators(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(scratch, "notes.txt")
    # Made-up text for the test, with mixed line ends and edge blanks.
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\ufeffa  \r\n\r\n  b\rc\u3000\n")
    rows = FO.text_records(read_files(spark, [path], "text", "notes")).orderBy("line_no").collect()
    assert [(r.line_no, r.text) for r in rows] == [(1, "\ufeffa"), (2, ""), (3, "b"), (4, "c")]


def test_numbered_lines_across_splits(spark):
    from rillet.sources.files import read_numbered_lines

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = []
    for k in range(3):
        p = os.path.join(scratch, f"f{k}.txt")
        with open(p, "w", encoding="utf-8", newline="") as fh:
            for i in range(1, 20001 + k * 7):
                fh.write(f"file {k} line {i} {'x' * (i % 13)}\r\n" if i % 5 else f"file {k} line {i}\n")
        paths.append(p)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = read_numbered_lines(spark, paths).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == sum(20000 + k * 7 for k in range(3))
    for r in rows:
        k, i = int(r.text.split()[1]), int(r.text.split()[3])
        assert r.path.endswith(f"f{k}.txt") and r.line == i


@pytest.mark.parametrize("files", [0, 1, 3])
def test_streams_read_tables_of_many_files(spark, files):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(None, b"good %d" % i, "message", 0, i, dt.datetime(2026, 1, 1), 0, None) for i in range(files and 20)]
    spark.createDataFrame(rows, TOPIC_FRAME_SCHEMA).repartition(max(files, 1)).write.parquet(f"{folder}/topic_records.parquet")
    assert sorted(r.message for r in jobs.sentiment_to_table(spark, folder).collect()) == sorted(r[1].decode() for r in rows)
