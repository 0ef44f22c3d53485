from pyspark.sql import functions as F

from dealerlake.operators.relational import (count_by, distinct_values_by, filter_not_equal,
                                             first_rows, last_rows, project_rename, sum_by,
                                             union_all)


def test_sum_drops_null_keys_and_zero_fills(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 5), ("b", None)], "k string, v int")
    assert sorted(tuple(r) for r in sum_by(df, ["k"], "v").collect()) == [("a", 3), ("b", 0)]
    counts = [tuple(r) for r in count_by(df, ["k"]).collect()]
    assert sorted(counts, key=lambda r: (r[0] is None, r[0] or "")) == [
        ("a", 2), ("b", 1), (None, 1)]


def test_not_equal_keeps_missing_values(spark):
    df = spark.createDataFrame([(0.0,), (None,), (-1.0,), (2.0,)], "q double")
    assert sorted(r.q for r in filter_not_equal(df, "q", 0.0).collect()
                  if r.q is not None) == [-1.0, 2.0]
    assert filter_not_equal(df, "q", 0.0).count() == 3


def test_first_and_last_rows_put_nulls_last(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "s string")
    assert [r.s for r in first_rows(df, ["s"], 2).collect()] == ["a", "b"]
    assert [r.s for r in last_rows(df, ["s"], 2).collect()] == ["b", None]


def test_distinct_values_and_union(spark):
    df = spark.createDataFrame([("t", "b"), ("t", "a"), ("t", None), ("t", "a"), (None, "z")],
                               "k string, v string")
    row = distinct_values_by(df, "k", "v").first()
    assert (row.k, row["values"], row.has_null) == ("t", ["a", "b"], True)
    u = union_all(df.select("k"), project_rename(df, {"v": "w"}))
    assert u.columns == ["k", "w"] and u.count() == 10
    assert u.where(F.col("w").isNotNull()).count() == 4
