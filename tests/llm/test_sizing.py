"""Tests for the workspace where operators materialize intermediate results."""

import time

import pytest

from martwright.llm.sizing import workspace


def test_materialization_waits_for_all_stages_when_one_join_side_is_empty(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    empty_df = (
        spark.range(10, numPartitions=1)
        .filter("xxhash64(id) = 0")
        .toDF("key")
        .repartition(2)
    )
    slow_df = (
        spark.range(2, numPartitions=2)
        .filter("reflect('java.lang.Thread', 'sleep', id * 3000) <> ''")
        .toDF("key")
    )
    with workspace(spark) as scratch:
        scratch.keep(empty_df)
        start_time = time.monotonic()
        joined_df = scratch.keep(empty_df.join(slow_df, "key"))
        assert time.monotonic() - start_time >= 3 and joined_df.isEmpty()


def test_restores_spark_conf_after_exception(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(LookupError), workspace(spark):
        raise LookupError
    assert spark.conf.getAll == original_conf
