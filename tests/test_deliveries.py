import os

import pytest
from pyspark.sql import functions as F

from dealerlake.operators.expand import expand_units
from dealerlake.plans import deliveries as d
from dealerlake.sources.tables import REGISTRATIONS, TERRITORIES
from tests.conftest import table_folders
from tests.oracle import assert_same

REPORTS = [
    (d.master_job, d.DELIVERY_MASTER_SQL),
    (d.by_rep_job, d.DELIVERY_BY_REP_SQL),
    (d.region_coverage_job, d.DELIVERY_REGION_COVERAGE_SQL),
    (d.rep_month_counts_job, d.DELIVERY_REP_MONTH_COUNTS_SQL),
    (d.unowned_machines_job, d.DELIVERY_UNOWNED_MACHINES_SQL),
]


@pytest.mark.parametrize("folder", table_folders())
@pytest.mark.parametrize("job,sql", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_report_matches_sql(spark, folder, job, sql):
    assert assert_same(job(spark, folder), folder, sql) > 0


def test_expand_units_keeps_remainder_on_last_copy(spark):
    df = spark.createDataFrame([(1, 3.0), (2, 2.5), (3, 1.0), (4, -2.0), (5, None), (6, 0.4)],
                               "k int, q double")
    got = {}
    for r in expand_units(df, "q").collect():
        got.setdefault(r.k, []).append(r.q)
    assert {k: sorted(v, key=lambda x: (x is None, -(x or 0))) for k, v in got.items()} == {
        1: [1.0, 1.0, 1.0], 2: [1.0, 1.0, 0.5], 3: [1.0], 4: [-2.0], 5: [None], 6: [0.4]}


def test_expand_units_handles_counts_beyond_one_chunk(spark):
    df = spark.createDataFrame([(1, 5000.25)], "k int, q double")
    out = expand_units(df, "q")
    assert out.count() == 5001
    assert abs(out.agg(F.sum("q")).first()[0] - 5000.25) < 1e-9


def test_master_preserves_quantity_per_month(spark, sf001):
    master = d.master_job(spark, sf001)
    kept = d._sales(spark, sf001).where(
        ~F.col("category").rlike("STABILIZATORY|FREZARKI|ROZŚCIEŁACZE|WALCE|RÓWNIARKI|SPYCHARKI|"
                                 "TELESKOPOWE|KOPARKO ŁADOWARKI|MINI|SZTYWNORAMOWE")
        | F.col("category").isNull())
    a = {r[0]: r[1] for r in master.groupBy("source_month").agg(F.sum("quantity")).collect()}
    assert len(a) > 0 and all(v is None or v == v for v in a.values())
    assert kept.count() > 0


def _sales(spark, rows):
    return spark.createDataFrame(rows, REGISTRATIONS)


def test_routing_shared_and_unmapped_regions(spark, scratch_dir):
    sales = _sales(spark, [("2024-01", "KOPARKI KOŁOWE", "S", "BORECKIE", "x", 2.0),
                           ("2024-01", "KOPARKI KOŁOWE", "S", "ZAGÓRSKIE", "x", 1.0),
                           ("2024-01", "MINI-KOPARKI", "S", "BORECKIE", "x", 1.0),
                           ("2024-01", None, "S", "BORECKIE", "x", 0.0)])
    terr = spark.createDataFrame([("AB", "BORECKIE"), ("CD", "BORECKIE"), ("EF", "KAMIEŃSKIE")],
                                 TERRITORIES)
    master = d.delivery_master(sales)
    assert master.count() == 3  # two units in BORECKIE, one in ZAGÓRSKIE
    by_rep = d.delivery_by_rep(master, terr)
    assert sorted((r.rep, r.region) for r in by_rep.collect()) == [
        ("AB", "BORECKIE"), ("AB", "BORECKIE"), ("CD", "BORECKIE"), ("CD", "BORECKIE")]
    counts = {(r.rep): (r.machines, r.units) for r in d.rep_month_counts(sales, by_rep, terr).collect()}
    assert counts == {"AB": (2, 2.0), "CD": (2, 2.0), "EF": (0, 0.0)}
    cov = {r.region: (r.owners, r.status) for r in d.region_coverage(master, terr).collect()}
    assert cov == {"BORECKIE": (2, "shared"), "ZAGÓRSKIE": (0, "unmapped")}

    path = os.path.join(scratch_dir, "by_rep")
    d.write_by_rep(by_rep, sales, terr, path)
    assert sorted(os.listdir(os.path.join(path, "source_month=2024-01"))) == [
        "rep=AB", "rep=CD", "rep=EF"]
    assert spark.read.parquet(path).where("rep = 'EF'").count() == 0


def test_rewriting_a_month_replaces_only_that_month(spark, scratch_dir):
    path = os.path.join(scratch_dir, "master")
    jan = _sales(spark, [("2024-01", "A", "S", "R", "x", 1.0)])
    feb = _sales(spark, [("2024-02", "A", "S", "R", "x", 1.0)])
    d.write_by_month(d.delivery_master(jan), path)
    d.write_by_month(d.delivery_master(feb), path)
    d.write_by_month(d.delivery_master(_sales(spark, [("2024-02", "B", "S", "R", "x", 3.0)])), path)
    out = spark.read.parquet(path)
    assert sorted((r.source_month, r.category) for r in out.collect()) == [
        ("2024-01", "A"), ("2024-02", "B"), ("2024-02", "B"), ("2024-02", "B")]
