"""Check that jobs avoid unnecessary shuffling, parsing and computation."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from tests import market
from tests.support import physical_plan, settings
from wickline.jobs import datasets
from wickline.models.blocks import Blocks, unpack
from wickline.operators.samples import build_scoring_samples
from wickline.operators.scaling import VECTOR_COLUMN
from wickline.plans import models
from wickline.sources.bar_csv import write_series_csv
from wickline.storage import METHOD_LIMIT_SETTING, checkpoint, materialize
from wickline.streaming import features as live_features
from wickline.streaming.log import AppendLog, newest_per_bar


def task_method_limit_column():
    return F.udf(
        lambda: TaskContext.get().getLocalProperty(METHOD_LIMIT_SETTING)
    )().alias("limit")


def test_checkpoint_and_materialize_apply_codegen_method_limit_and_restore_config(
    spark,
):
    spark = spark.newSession()
    limits_df = spark.range(1).select(task_method_limit_column())
    assert (
        checkpoint(limits_df).first().limit
        == materialize(limits_df, "limits").first().limit
        == "8000"
    )
    assert spark.conf.get(METHOD_LIMIT_SETTING, None) is None
    with settings(spark, {METHOD_LIMIT_SETTING: 9000}):
        assert (
            checkpoint(limits_df).first().limit
            == spark.conf.get(METHOD_LIMIT_SETTING)
            == "9000"
        )


def test_pattern_flags_remain_smallint_during_window_shuffle(spark):
    df = market.bars_frame(spark, market.random_walk_bars("X", 30)).selectExpr(
        "*", "100S AS flag"
    )
    vector_fields_df = build_scoring_samples(df, ["close", "flag"]).rows.select(
        f"{VECTOR_COLUMN}.*"
    )
    assert [dtype for _, dtype in vector_fields_df.dtypes] == [
        "array<double>",
        "array<smallint>",
    ]


def single_period_in_three_partitions(spark):
    return spark.range(9, numPartitions=3).selectExpr(
        "'X' AS symbol", "timestamp_seconds(id) AS ts"
    )


def test_sparse_flag_blocks_are_compact_and_countable_without_features(spark):
    flags = {f"flag{i}": F.expr(f"smallint(if(id = {i}, -100, 0))") for i in range(20)}
    df = spark.range(100).selectExpr(
        "*", "'X' AS symbol", "timestamp_seconds(id) AS ts", "id / 7 AS close"
    )
    blocks = Blocks.of(
        build_scoring_samples(df.withColumns(flags), ["close", *flags])
    ).stored()
    (full_block,), (featureless_block,) = (
        unpack(variant.frame.toArrow().to_batches())
        for variant in (blocks, blocks.without_features())
    )
    assert full_block.values.tolist() == [
        [row_idx / 7, *(-100 * (row_idx == i) for i in range(20))]
        for row_idx in range(100)
    ]
    assert len(full_block.fact("values")) < full_block.values.nbytes / 4
    assert (
        featureless_block.values.size,
        featureless_block.length,
        featureless_block.samples,
    ) == (0, 24, full_block.samples)


def test_near_deduplicates_only_when_reading_multiple_versions(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), newest_per_bar, F.lit(True))
    df = single_period_in_three_partitions(spark)
    for version in (1, 2):
        log.append(version, df.withColumn("close", F.lit(version)))
        nearby_df = log.before(version + 1).near(df, 1, 1)
        assert ("max_by" in physical_plan(nearby_df)) == (version == 2)
        assert [row.close for row in nearby_df.collect()] == [version] * 9


def test_streaming_features_are_written_without_repartitioning(spark, tmp_path):
    log = live_features._open_features_log(spark, str(tmp_path))
    constant_columns = dict.fromkeys(
        ["row_idx", "volume", "rsi_14", "bb_width"], F.lit(50)
    )
    log.append(
        0, df := single_period_in_three_partitions(spark).withColumns(constant_columns)
    )
    assert (
        len(log.read().inputFiles()) == 3
        and sorted(log.read().collect()) == df.collect()
    )


def test_feature_csv_is_parsed_once(spark, tmp_path):
    df = single_period_in_three_partitions(spark).withColumn("close", F.lit(1.5))
    write_series_csv(df, f"{tmp_path}/features")
    features_df = datasets.read_features(spark, f"{tmp_path}/features", ["close"])
    assert (
        "FileScan csv" not in physical_plan(features_df)
        and sorted(features_df.collect()) == df.collect()
    )


def test_csv_export_applies_codegen_method_limit(spark, tmp_path):
    write_series_csv(
        single_period_in_three_partitions(spark).select(
            "*", task_method_limit_column()
        ),
        f"{tmp_path}/rows",
    )
    assert {
        row.limit for row in spark.read.csv(f"{tmp_path}/rows", header=True).collect()
    } == {"8000"}
