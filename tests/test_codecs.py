"""Compressed logs: per-file validation and reading real files."""

from __future__ import annotations

import gzip
import os

import zstandard
from tideline.sources.lines import read_text_logs


def _write(folder, name, data: bytes) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_plain_file_split_into_many_blocks_keeps_order(spark, tmp_dir):
    text = "".join(f"line {i:06d} {'x' * 200}\n" for i in range(20000)).encode()
    path = _write(tmp_dir, "big_log", text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        rows = read_text_logs(spark, [path]).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r.line_no for r in rows) == list(range(1, 20001))
    assert all(r.line.startswith(f"line {r.line_no - 1:06d}") for r in rows)
