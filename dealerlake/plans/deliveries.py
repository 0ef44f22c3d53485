"""Delivery sheets: one row per machine registered, routed to the sales representatives.

Each month's registration sheet becomes a master delivery list: irrelevant machine
categories are dropped, a row counting several machines becomes one row per machine,
and empty entry columns are added for the representatives to fill in. The master rows
are then routed to every representative owning the row's region (a region may have two
owners or none).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.functions.text import contains_any_literal
from dealerlake.operators.expand import expand_units
from dealerlake.operators.relational import filter_not_equal
from dealerlake.session import job_dir
from dealerlake.sources.tables import read_table, read_written

# Category keywords that are not delivered by the dealer; matched case-sensitively.
EXCLUDED_KEYWORDS = ("STABILIZATORY", "FREZARKI", "ROZŚCIEŁACZE", "WALCE", "RÓWNIARKI",
                     "SPYCHARKI", "TELESKOPOWE", "KOPARKO ŁADOWARKI", "MINI", "SZTYWNORAMOWE")

# Small wheel loaders are delivered only from 120 KM up: the category (with its two
# blanks) and the size classes below that, matched exactly.
EXCLUDED_CATEGORY = "ŁADOWARKI KOŁOWE  (<150KM)"
EXCLUDED_SECTIONS = ("0 < 30 KM", "30 < 60 KM", "60 < 70 KM", "70 < 80 KM", "80 < 100 KM",
                     "100 < 120 KM")

SHEET_COLUMNS = ["category", "section", "region", "period", "quantity"]
ENTRY_COLUMNS = ["rep", "machine", "client", "notes"]
MASTER_COLUMNS = ["source_month", *SHEET_COLUMNS, *ENTRY_COLUMNS]
BY_REP_COLUMNS = ["source_month", "rep", *SHEET_COLUMNS, "machine", "client", "notes"]


def delivery_master(sales: DataFrame) -> DataFrame:
    """Filtered sales of every ``source_month``, one row per machine, entry columns empty.

    Rows are dropped when the category contains an excluded keyword (a NULL category is
    kept), when they are small wheel loaders of an excluded size class, or when the
    quantity is 0 (NULL is kept). Quantities above 1 are expanded into unit rows. The
    period becomes the source month.
    """
    q = F.col("quantity")
    small_loader = (F.col("category") == F.lit(EXCLUDED_CATEGORY)) & F.col("section").isin(
        list(EXCLUDED_SECTIONS))
    kept = filter_not_equal(sales.where(
        ~contains_any_literal("category", EXCLUDED_KEYWORDS)
        & ~F.coalesce(small_loader, F.lit(False))), "quantity", 0.0)
    kept = kept.withColumn("quantity", F.when(~F.isnan(q), q))
    rows = expand_units(kept, "quantity")
    rows = rows.withColumn("period", F.col("source_month"))
    for c in ENTRY_COLUMNS:
        rows = rows.withColumn(c, F.lit(""))
    return rows.select(*MASTER_COLUMNS)


def delivery_by_rep(master: DataFrame, territories: DataFrame) -> DataFrame:
    """Master rows paired with every representative owning their region (exact match)."""
    owners = territories.select("rep", "region").distinct()
    routed = master.drop("rep").join(owners, "region", "inner")
    return routed.select(*BY_REP_COLUMNS)


def region_coverage(master: DataFrame, territories: DataFrame) -> DataFrame:
    """Per region of the master list: owners, machines and a coverage status."""
    owners = (territories.groupBy("region")
              .agg(F.count_distinct("rep").alias("owners")))
    machines = master.groupBy("region").agg(F.count(F.lit(1)).alias("machines"))
    out = machines.join(owners, "region", "left").select(
        "region", F.coalesce("owners", F.lit(0)).cast("long").alias("owners"), "machines")
    status = (F.when(F.col("owners") == 0, F.lit("unmapped"))
              .when(F.col("owners") > 1, F.lit("shared")).otherwise(F.lit("single")))
    return out.withColumn("status", status)


def rep_month_counts(sales: DataFrame, by_rep: DataFrame, territories: DataFrame) -> DataFrame:
    """Machines and units per month and representative, zero for representatives without any.

    Every ``source_month`` of the input meets every representative: the representative
    list (a small dimension) is attached to each month as an array and exploded, so no
    cross join is planned.
    """
    reps = territories.agg(F.sort_array(F.collect_set("rep"))).scalar()
    grid = (sales.select("source_month").distinct()
            .select("source_month", F.explode(reps).alias("rep")))
    counts = by_rep.groupBy("source_month", "rep").agg(
        F.count(F.lit(1)).alias("machines"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("units"))
    out = grid.join(counts, ["source_month", "rep"], "left")
    return out.select("source_month", "rep",
                      F.coalesce("machines", F.lit(0)).cast("long").alias("machines"),
                      F.coalesce("units", F.lit(0.0)).alias("units"))


def unowned_machines(master: DataFrame, territories: DataFrame) -> DataFrame:
    """Machines per month and region that no representative owns, so they can be assigned.

    A NULL region counts as unowned; regions are compared exactly, as the routing does.
    """
    owned = territories.select("region").where(F.col("region").isNotNull()).distinct()
    rows = master.join(owned, "region", "left_anti")
    return rows.groupBy("source_month", "region").agg(
        F.count(F.lit(1)).alias("machines"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("units"))


# ---------------------------------------------------------------- outputs

def write_by_month(df: DataFrame, path: str, keys: Sequence[str] = ("source_month",),
                   order: Sequence[str] = ("category", "section")) -> None:
    """One sorted output per month (and rep); rewriting a month replaces only its outputs.

    The rows are range-partitioned on the keys and the sort columns together, so a month
    holding much of the data is split over several tasks (and files, numbered in sort
    order) instead of landing in one.
    """
    keys = list(keys)
    (df.orderBy(*keys, *order)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


def write_by_rep(by_rep: DataFrame, sales: DataFrame, territories: DataFrame,
                 path: str) -> None:
    """One output per month and representative, an empty one where nothing is delivered."""
    write_by_month(by_rep, path, keys=("source_month", "rep"))
    present = by_rep.select("source_month", "rep").distinct()
    reps = territories.agg(F.sort_array(F.collect_set("rep"))).scalar()
    months = sales.select("source_month").distinct().select(
        "source_month", F.explode(reps).alias("rep"))
    missing = months.join(present, ["source_month", "rep"], "left_anti")
    empty = by_rep.drop("source_month", "rep").limit(0)
    # One entry per empty (month, representative) pair: a handful of names, not rows.
    for month, rep in missing.collect():
        empty.write.mode("overwrite").parquet(
            os.path.join(path, f"source_month={month}", f"rep={rep}"))


# ---------------------------------------------------------------- jobs over a folder

def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "registrations")


def _territories(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "territories")


def master_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the master list month by month, and return what was written."""
    master, path = delivery_master(_sales(spark, folder)), job_dir(spark, "delivery-master")
    write_by_month(master, path)
    return read_written(master, path)


def by_rep_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write each representative's list for each month, and return what was written."""
    sales, territories = _sales(spark, folder), _territories(spark, folder)
    by_rep = delivery_by_rep(delivery_master(sales), territories)
    path = job_dir(spark, "delivery-by-rep")
    write_by_rep(by_rep, sales, territories, path)
    return read_written(by_rep, path)


def region_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return region_coverage(delivery_master(_sales(spark, folder)), _territories(spark, folder))


def unowned_machines_job(spark: SparkSession, folder: str) -> DataFrame:
    return unowned_machines(delivery_master(_sales(spark, folder)), _territories(spark, folder))


def rep_month_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    sales, terr = _sales(spark, folder), _territories(spark, folder)
    return rep_month_counts(sales, delivery_by_rep(delivery_master(sales), terr), terr)


# ---------------------------------------------------------------- the same reports in SQL
# The same reports in plain SQL over the input tables (DuckDB dialect), used by the tests.

DELIVERY_MASTER_SQL = """
WITH f AS (
  SELECT * FROM registrations
  WHERE NOT coalesce(contains(category, 'STABILIZATORY') OR contains(category, 'FREZARKI')
        OR contains(category, 'ROZŚCIEŁACZE') OR contains(category, 'WALCE')
        OR contains(category, 'RÓWNIARKI') OR contains(category, 'SPYCHARKI')
        OR contains(category, 'TELESKOPOWE') OR contains(category, 'KOPARKO ŁADOWARKI')
        OR contains(category, 'MINI') OR contains(category, 'SZTYWNORAMOWE'), false)
    AND NOT coalesce(category = 'ŁADOWARKI KOŁOWE  (<150KM)' AND section IN ('0 < 30 KM', '30 < 60 KM',
        '60 < 70 KM', '70 < 80 KM', '80 < 100 KM', '100 < 120 KM'), false)
    AND (quantity IS NULL OR quantity <> 0)),
u AS (SELECT *, unnest(generate_series(1, CASE WHEN quantity > 1 THEN CAST(ceil(quantity) AS BIGINT) ELSE 1 END)) AS i
      FROM f)
SELECT source_month, category, section, region, source_month AS period,
       CASE WHEN quantity > 1 THEN (CASE WHEN i <= floor(quantity) THEN 1.0 ELSE quantity - floor(quantity) END)
            ELSE quantity END AS quantity,
       '' AS rep, '' AS machine, '' AS client, '' AS notes
FROM u
"""

DELIVERY_BY_REP_SQL = f"""
WITH m AS ({DELIVERY_MASTER_SQL})
SELECT m.source_month, t.rep, m.category, m.section, m.region, m.period, m.quantity, m.machine, m.client, m.notes
FROM m JOIN (SELECT DISTINCT rep, region FROM territories) t ON m.region = t.region
"""

DELIVERY_REGION_COVERAGE_SQL = f"""
WITH m AS ({DELIVERY_MASTER_SQL}),
o AS (SELECT region, count(DISTINCT rep) AS owners FROM territories GROUP BY region),
r AS (SELECT region, count(*) AS machines FROM m GROUP BY region)
SELECT r.region, CAST(coalesce(o.owners, 0) AS BIGINT) AS owners, r.machines,
       CASE WHEN coalesce(o.owners, 0) = 0 THEN 'unmapped' WHEN o.owners > 1 THEN 'shared' ELSE 'single' END AS status
FROM r LEFT JOIN o ON r.region = o.region
"""

DELIVERY_REP_MONTH_COUNTS_SQL = f"""
WITH b AS ({DELIVERY_BY_REP_SQL}),
g AS (SELECT * FROM (SELECT DISTINCT source_month FROM registrations) CROSS JOIN (SELECT DISTINCT rep FROM territories)),
c AS (SELECT source_month, rep, count(*) AS machines, coalesce(sum(quantity), 0) AS units FROM b GROUP BY 1, 2)
SELECT g.source_month, g.rep, CAST(coalesce(c.machines, 0) AS BIGINT) AS machines,
       CAST(coalesce(c.units, 0) AS DOUBLE) AS units
FROM g LEFT JOIN c ON g.source_month = c.source_month AND g.rep = c.rep
"""

DELIVERY_UNOWNED_MACHINES_SQL = f"""
WITH m AS ({DELIVERY_MASTER_SQL})
SELECT source_month, region, count(*) AS machines, CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS units
FROM m WHERE region IS NULL OR region NOT IN (SELECT region FROM territories WHERE region IS NOT NULL)
GROUP BY 1, 2
"""
