import json
import os

import pytest
from tessera.jobs.__main__ import main


def _write(folder, name, body):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(body)
    return path


def test_pagerank_command_reads_text_and_sets_aside_bad_lines(spark, tmp_path):
    links = _write(tmp_path / "links", "input.txt", "A B\nA C\n# note\nB C\nC A\nlonely\n")
    out = tmp_path / "pr"
    assert main(["pagerank", str(links.parent), "10", str(out)]) == 0
    text = "".join(open(p).read() for p in (out / "ranks").glob("part-*"))
    assert "A has rank: 1.1667" in text and text.count(" has rank: ") == 3
    bad = spark.read.parquet(str(out / "rejected")).collect()
    assert sorted((r.byte_offset, r.reason) for r in bad) == [(8, "comment"), (23, "one_field")]
