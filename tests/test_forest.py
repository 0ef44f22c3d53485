import numpy as np
from pyspark.sql import functions as F

from dealerlake.operators import forest


def test_large_nodes_are_split_as_small_ones(spark):
    rows = spark.range(2000).select((F.col("id") % 7).alias("a"), (F.col("id") * 5 % 23).alias("b"),
                                    (F.col("id") * F.col("id") % 19 + F.col("id") % 7).alias("y"))
    whole, split = (forest.fit(rows, ["a", "b"], "y", 3, 1, 6, 128, node_rows=n) for n in (10_000, 200))
    assert whole.totalNumNodes == split.totalNumNodes > 3
    assert np.allclose(whole.featureImportances, split.featureImportances)
    both = whole.transform(rows).withColumnRenamed("prediction", "p")
    assert split.transform(both).where("abs(prediction - p) > 1e-9").count() == 0


def test_equal_features_count_as_one_row_with_their_sums(spark, monkeypatch):
    # Made-up rows: 140 different features, each 30 times with different labels.
    rows = spark.range(4200).select((F.col("id") % 7).alias("a"), (F.col("id") % 20).alias("b"),
                                    (F.col("id") % 11 + F.col("id") % 7).alias("y"))
    written = []
    monkeypatch.setattr(forest, "materialize", lambda df, *a, **k: written.append(df) or df.localCheckpoint())
    whole = forest.fit(rows, ["a", "b"], "y", 3, 1, 8, 128, node_rows=140)
    assert not written  # the different rows fit one task, however many copies there are
    split = forest.fit(rows, ["a", "b"], "y", 3, 1, 8, 128, node_rows=30)
    assert len(written) > 2 and whole.totalNumNodes == split.totalNumNodes > 3
    assert np.allclose(whole.featureImportances, split.featureImportances)
    both = whole.transform(rows).withColumnRenamed("prediction", "p")
    assert split.transform(both).where("abs(prediction - p) > 1e-9").count() == 0


def test_rows_that_no_split_can_part_end_in_one_leaf(spark):
    rows = spark.range(300).select(F.lit(1).alias("a"), (F.col("id") % 2).alias("y"))
    for node_rows in (1000, 50):
        model = forest.fit(rows, ["a"], "y", 4, 1, 5, 128, node_rows=node_rows)
        assert model.totalNumNodes == 4
        assert abs(model.transform(rows.limit(1)).first().prediction - 0.5) < 0.1


def test_a_tree_finds_the_best_splits():
    a = np.array([0, 0, 1, 1, 2, 2, 2])
    b = np.array([0, 1, 0, 1, 0, 1, 1])
    label = np.array([1.0, 1, 1, 1, 5, 9, 9])
    feature, at, left, value, gains = forest.grow(np.column_stack([a, b]), label, np.ones(7), [3, 2], 4)
    assert feature.tolist() == [0, -1, 1, -1, -1] and at[0] == 1 and left[[0, 2]].tolist() == [1, 3]
    assert value[[1, 3, 4]].tolist() == [1, 5, 9] and gains.argmax() == 0


def test_more_values_than_bins_share_bins(spark):
    rows = spark.range(1000).select("id", (F.col("id") >= 500).cast("int").alias("y"))
    model = forest.fit(rows, ["id"], "y", 5, 1, 3, 10)
    assert len(model.cuts[0]) < 10
    found = model.transform(rows).where("abs(prediction - y) > 0.5").count()
    assert found <= 100
