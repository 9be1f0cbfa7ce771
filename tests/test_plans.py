"""Plan checks: the hot paths stay in the JVM, prune columns and avoid pairings."""

from __future__ import annotations

from marktide import jobs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pnl_plan_has_no_python_and_no_pairing_join(spark):
    layers = jobs.Layers(spark, data_dir("sf0.001"))
    plan = _plan(layers.pnl)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top1_is_limited_before_the_shuffle(spark):
    layers = jobs.Layers(spark, data_dir("sf0.001"))
    layers.spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(layers.bronze_trades)
    finally:
        layers.spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_feed_scan_reads_only_needed_columns(spark):
    df = jobs.approx_distinct_trade_ids(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<trade_id:string,book:string,received_at:timestamp>" in plan


def test_inputs_are_spread_only_when_the_scan_has_few_splits(spark):
    from marktide.sources.inputs import spread

    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, numPartitions=cores * 2)
    assert spread(wide) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    assert spread(narrow).rdd.getNumPartitions() == cores


def test_tasks_read_little_enough_to_sort(spark, tmp_path):
    path, cores = str(tmp_path / "rows"), "spark.sql.files.minPartitionNum"
    spark.range(0, 3_000_000, numPartitions=1).selectExpr("rand(1) AS value").write.option("parquet.block.size", 1 << 20).parquet(path)
    spark.conf.set(cores, "1")  # as if the file were large for the cluster
    try:
        assert spark.read.parquet(path).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset(cores)
