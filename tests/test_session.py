"""Settings that the library changes for a while."""

from __future__ import annotations

import pytest

from marketframe.session import many_folders


def test_many_folders_are_listed_by_few_tasks(spark, scratch_dir):
    spark.range(60).selectExpr("id", "id AS part").coalesce(1).write.partitionBy("part").parquet(f"{scratch_dir}/t")
    spark.sparkContext.setJobGroup("listing", "many folders")
    with many_folders(spark):
        table = spark.read.schema("id long, part long").parquet(f"{scratch_dir}/t")
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages) <= 4 * spark.sparkContext.defaultParallelism < 60
    assert table.count() == 60


def test_the_setting_is_restored_after_an_error(spark):
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    with pytest.raises(ValueError), many_folders(spark):
        raise ValueError("made up for the test")
    assert spark.conf.get(key) == before
