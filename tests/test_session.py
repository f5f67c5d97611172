"""Shared folders: checkpoints come from the session, outputs get fresh folders."""

from __future__ import annotations

import os

from waybill.session import OUTPUT_KEY, checkpoint_dir, output_dir, shuffle_partitions


def test_checkpoint_folder_comes_from_the_session(spark):
    assert checkpoint_dir(spark) == spark.sparkContext.getCheckpointDir()


def test_output_folders_are_fresh_and_follow_the_setting(spark, scratch):
    a, b = output_dir(spark, "job"), output_dir(spark, "job")
    assert a != b and os.path.basename(a).startswith("job-")
    spark.conf.set(OUTPUT_KEY, scratch)
    try:
        assert output_dir(spark, "other").startswith(scratch)
    finally:
        spark.conf.unset(OUTPUT_KEY)


def test_range_steps_use_at_least_one_partition_per_core(spark):
    assert shuffle_partitions(spark) >= spark.sparkContext.defaultParallelism
