from datetime import date

import pytest
from pyspark.sql import functions as F

from dealerlake.plans import forecast as fc
from dealerlake.plans import market as m
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return m.clean_job(spark, sf001)


@pytest.fixture(scope="module")
def run(clean):
    return fc.ForecastRun(clean)


def test_encoding_and_grid_match_sql(spark, sf001):
    assert assert_same(fc.label_encoding_job(spark, sf001), sf001, fc.LABEL_ENCODING_SQL) > 0
    assert assert_same(fc.scoring_grid_job(spark, sf001), sf001, fc.SCORING_GRID_SQL) > 0


def test_split_is_repeatable_and_near_a_fifth(spark, clean):
    a = fc.train_test_split(clean)
    b = fc.train_test_split(clean.repartition(3).sortWithinPartitions("col"))
    assert a.exceptAll(b).count() == 0
    share = a.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert abs(share - 0.2) < 0.03


def test_model_beats_the_mean_on_held_out_rows(run):
    metrics = run.metrics().first()
    assert metrics.test_rows > 0 and metrics.r2 > 0.1
    assert metrics.mse < run.baseline_mse()


def test_forecast_rows_are_grid_rows_with_plausible_levels(run, clean):
    forecast = run.forecast()
    grid = fc.scoring_grid(run.clean)
    keys = ["year", "month", "region", "type", "section"]
    assert forecast.select(*keys).exceptAll(grid).count() == 0
    assert forecast.agg(F.min("predicted_quantity")).first()[0] >= 1
    scored = run.model.transform(fc.encode(grid, run.codes))
    mean_pred = {r.type: r.p for r in scored.groupBy("type").agg(F.avg("prediction").alias("p")).collect()}
    mean_qty = {r.type: r.q for r in clean.groupBy("type").agg(F.avg("quantity").alias("q")).collect()}
    for typ, p in mean_pred.items():
        assert abs(p - mean_qty[typ]) <= 0.5 * mean_qty[typ]


def test_rounding_is_half_to_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,)], "prediction double")
    assert [r.v for r in df.select(F.rint("prediction").cast("long").alias("v")).collect()] == [0, 2, 2]


def test_fit_summary_lists_every_feature(run):
    rows = run.fit_summary().collect()
    assert [r.feature for r in rows] == fc.FEATURE_COLUMNS
    assert all(r.num_trees == fc.TREES for r in rows)
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-6
    assert rows[0].train_rows == run.train.count()


def test_backtest_follows_the_actual_level_without_seeing_it(spark, clean, scratch_dir):
    # The two latest months that the small tables have.
    months = clean.select(F.make_date("year", "month", F.lit(1)).alias("m")).distinct()
    first = sorted(r.m for r in months.collect())[-2]
    fc.backtest(clean, first, f"{scratch_dir}/a", trees=20)
    rows = spark.read.parquet(f"{scratch_dir}/a/months")
    keys = ["year", "month", "type"]
    assert rows.select(*keys).distinct().count() == rows.count() > 0
    seen = clean.where(F.make_date("year", "month", F.lit(1)) < F.lit(first)).groupBy("type").count()
    for row in rows.join(seen.where("count >= 80"), "type").where("test_rows >= 80").collect():
        assert abs(row.predicted_mean - row.actual_mean) <= 0.5 * row.actual_mean
    metrics = spark.read.parquet(f"{scratch_dir}/a/metrics").first()
    assert metrics.test_rows == rows.agg(F.sum("test_rows")).first()[0] and metrics.mse > 0

    late = F.make_date("year", "month", F.lit(1)) >= F.lit(first)
    other = clean.withColumn("quantity", F.when(late, F.col("quantity") * 7).otherwise(F.col("quantity")))
    fc.backtest(other, first, f"{scratch_dir}/b", trees=20)
    again = spark.read.parquet(f"{scratch_dir}/b/months").select(*keys, "predicted_mean")
    pairs = rows.select(*keys, F.col("predicted_mean").alias("p")).join(again, keys).collect()
    assert len(pairs) == rows.count()
    assert all(abs(r.p - r.predicted_mean) < 1e-6 for r in pairs)


def test_backtest_without_a_past_has_no_rows(spark, clean, scratch_dir):
    fc.backtest(clean, date(2001, 1, 1), scratch_dir + "/none", trees=2)
    assert spark.read.parquet(f"{scratch_dir}/none/months").count() == 0


def test_model_does_not_depend_on_the_shuffle_setting(spark):
    rows = spark.range(300).select(*[((F.col("id") * (i + 3)) % 11).cast("int").alias(c)
                                     for i, c in enumerate(fc.FEATURE_COLUMNS)],
                                   (F.col("id") % 7).cast("double").alias("quantity"))
    setting, found = "spark.sql.shuffle.partitions", []
    before = spark.conf.get(setting)
    try:
        for parts in ("3", "8"):
            spark.conf.set(setting, parts)
            model = fc.fit_forest(rows, trees=3, max_depth=3).stages[-1]
            found.append(model.toDebugString.split("\n", 1)[1])  # without the model's own id
    finally:
        spark.conf.set(setting, before)
    assert found[0] == found[1]


def test_training_does_not_send_the_growing_trees_to_the_tasks(run):
    forest = run.model.stages[-1]
    assert forest.getCacheNodeIds() and forest.getNumTrees == fc.TREES
    assert forest.getMaxDepth() == 14 and forest.getMaxBins() == 128


def test_deeper_trees_take_no_more_passes_over_small_tables(spark):
    rows = spark.range(600).select(*[((F.col("id") * (i + 3)) % 13).cast("int").alias(c)
                                     for i, c in enumerate(fc.FEATURE_COLUMNS)],
                                   (F.col("id") % 17).cast("double").alias("quantity"))
    jobs = []
    for depth in (2, 10):
        spark.sparkContext.setJobGroup(f"forest-{depth}", "training")
        assert fc.fit_forest(rows, trees=3, max_depth=depth).stages[-1].getMaxDepth() == depth
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"forest-{depth}")))
    spark.sparkContext.setJobGroup("", "")
    assert jobs[0] == jobs[1] > 0
