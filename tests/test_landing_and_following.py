"""Loading landing files in several runs, and following searches across a stop, on files and records made up for the tests."""

from __future__ import annotations

import json
import os

from postpulse.plans.files import rank_events_from_files, write_lines
from postpulse.plans.streams import stream_archive_lines

FILES = {
    "a/1.jsonl": ['\ufeff{"id_str":"0"}', '{"id_str":"1","text":"old","created_at":"2026-02-14 20:00:00+00:00"}', "[1]", '{"id_str":"2"}', '{"text":"no id"}'],
    "a/2.jsonl": ['{"id_str":"2","text":"new"}', "", '{"id_str":"3"}', '{"id_str":"3","text":"twice"}', '{"text":"no id"}'],
    "b/1.jsonl": ['{"id_str":"1","text":"newest","created_at":"2026-02-14 19:00:00+00:00"}', '{"cut'],
}


def _land(folder, files):
    for name, lines in files.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n")


def test_marks_survive_archives_and_keep_their_line_out_of_rankings(spark, tmp_path):
    folder = str(tmp_path / "in")
    lines = ['\ufeff{"text":"hidden"}', '{"text":"shown"}']
    _land(folder, {"marked.jsonl": lines})
    ranked = rank_events_from_files(spark, folder, output_dir=str(tmp_path / "archive")).collect()
    assert [r["item"] for r in ranked if r["section"] == "keywords"] == ["shown"]
    assert {r["value"] for r in stream_archive_lines(spark, folder, str(tmp_path / "out")).collect()} == set(lines)
    table = spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1)
    assert {r["value"] for r in write_lines(table, str(tmp_path / "lines")).collect()} == set(lines)
