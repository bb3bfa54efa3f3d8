"""Connected components on long chains, and creation times at other offsets and clock changes."""

from __future__ import annotations

from pyspark.sql import functions as F

from postpulse.functions.timestamps import format_utc, parse_created_at
from postpulse.operators import components
from postpulse.operators.components import connected_components
from postpulse.plans.learn import connected_labels


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(300)] + [(900, 901), (5, 5), (901, 900)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(301)}, 900: 900, 901: 900}


def test_few_links_take_few_tasks(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(300)], "a long, b long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.sparkContext.setJobGroup("few links", "components of a small graph")
    try:
        assert connected_components(links).count() == 301
    finally:
        spark.sparkContext._jsc.clearJobGroup()
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("few links") for s in tracker.getJobInfo(j).stageIds]
    tasks = sum(s.numCompletedTasks for s in stages if s)
    assert 0 < tasks < 200, tasks


def test_many_links_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_OF_A_TASK", 10)
    test_a_long_chain_is_one_component(spark)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_stories_join_along_a_chain_of_bands(spark):
    members = spark.createDataFrame([(i + d, i) for i in range(200) for d in (0, 1)], "text_id long, band_key long")
    assert {r["story_id"] for r in connected_labels(members).collect()} == {0}


def test_only_times_at_offset_zero_are_read(spark):
    times = spark.createDataFrame([("Sat Feb 14 21:03:44 +0000 2026",), ("Sat Feb 14 21:03:44 +0100 2026",),
                                   ("2026-02-14 21:03:44+00:00",), ("2026-02-14 21:03:44+01:00",)], "t string")
    read = [r[0] for r in times.select(parse_created_at(F.col("t")).isNotNull()).collect()]
    assert read == [True, False, True, False]


def test_times_are_written_in_utc_when_clocks_go_back(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hours = spark.range(4).select(format_utc(F.timestamp_seconds(F.lit(1793511000) + F.col("id") * 3600)).alias("t"))
        assert [r["t"][11:] for r in hours.collect()] == ["05:30:00+00:00", "06:30:00+00:00", "07:30:00+00:00", "08:30:00+00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
