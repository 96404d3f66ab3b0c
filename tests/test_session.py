"""Session settings and scratch folders."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tidewater.operators import sharding
from tidewater.session import checkpoint_root, prepare, scratch_dir


def test_checkpoint_root_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    assert a != b and a.startswith(root + "/tidewater/job-")


def test_prepare_sets_utc_and_adaptive_execution(spark):
    prepare(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_shard_even_writes_one_part_per_shard(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="shards-"), "out")
    df = spark.range(400).withColumnRenamed("id", "seq")
    sharding.shard_even(df, 8).write.parquet(folder)
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) == 8
    back = spark.read.parquet(folder)
    per_file = back.groupBy(F.input_file_name().alias("f")).agg(F.countDistinct("shard").alias("n")).collect()
    assert all(r.n == 1 for r in per_file) and back.count() == 400


def test_writes_into_folders_need_no_sort(spark):
    prepare(spark)
    spark.sql("CREATE TABLE IF NOT EXISTS alert_outputs (seq BIGINT, output STRING) USING parquet PARTITIONED BY (output)")
    plan = spark.sql("EXPLAIN INSERT INTO alert_outputs SELECT id, CAST(id % 2 AS STRING) FROM range(10)").first()[0]
    assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort [" not in plan


def test_large_shards_fill_several_partitions(spark):
    rows = spark.range(900).select(F.col("id").alias("seq"), F.col("id").cast("string").alias("sensor_id"))
    copies = sharding.shard_replicate(rows, 2, parts=3)
    placed, _rejects = sharding.shard_custom(rows, 2, parts=3)
    for sharded, size in ((copies, 1800), (placed, 900)):
        where = sharded.groupBy("shard", F.spark_partition_id().alias("at")).count().collect()
        assert sum(r["count"] for r in where) == size
        assert {(r.shard, r.at) for r in where} == {(at // 3, at) for at in range(6)}
