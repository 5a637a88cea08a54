"""Lake helpers: version markers, path checks."""

from __future__ import annotations

from corpus_refinery.sources.lake import Lake, path_exists


def test_markers_round_trip_locations(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake with space")
    inside = lake.new_version("silver")
    lake.commit("silver", inside)
    outside = f"{scratch}/elsewhere/v-1"
    lake.commit("gold", outside)
    reopened = Lake(spark, f"{scratch}/lake with space")
    assert reopened.location("silver") == inside
    assert reopened.location("gold") == outside
    assert not reopened.has("dead_letter")
    assert path_exists(spark, f"{scratch}/lake with space/_versions/silver")
    assert not path_exists(spark, f"{scratch}/nothing-here")


def test_many_shard_folders_are_listed_by_few_tasks(spark, scratch):
    lake = Lake(spark, scratch)
    sc, shards = spark.sparkContext, 40 + 6 * spark.sparkContext.defaultParallelism
    lake.land(spark.range(shards).selectExpr("string(id) AS id", "concat('s', id) AS shard").coalesce(1))
    sc.setJobGroup("listing", "bronze is listed")
    try:
        bronze = lake.bronze()
        tracker = sc.statusTracker()
        stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(s.numTasks for s in stages) <= 4 * sc.defaultParallelism
    assert bronze.count() == shards
