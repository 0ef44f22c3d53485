import os

from pyspark.sql import functions as F

from dealerlake.plans.market import month_dimension, split_canonical_name
from dealerlake.sources.files import list_files
from dealerlake.sources.tables import read_delimited, write_table


def test_list_files_reports_names_and_sizes(spark, scratch_dir):
    for name, size in (("a.xlsx", 3), ("b.xlsx", 5), ("c.pdf", 7)):
        with open(os.path.join(scratch_dir, name), "wb") as fh:
            fh.write(b"x" * size)
    got = sorted((os.path.basename(r.path), r.length)
                 for r in list_files(spark, scratch_dir, "*.xlsx").collect())
    assert got == [("a.xlsx", 3), ("b.xlsx", 5)]


def test_delimited_exports_round_trip(spark, scratch_dir):
    # Made-up export rows with Polish letters.
    rows = [("Łucja Żak", "Oferty", "2.12.2024", "08:00:00", "2.12.2024", "09:30:00", "01:30:00"),
            ("Jan Ćwik", None, "3.12.2024", "10:00:00", "3.12.2024", "10:05:00", None)]
    path = os.path.join(scratch_dir, "export.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("user;category;start_date;start_time;end_date;end_time;duration\n")
        for r in rows:
            fh.write(";".join("" if v is None else v for v in r) + "\n")
    got = sorted(tuple(r) for r in read_delimited(spark, path).collect())
    assert got == sorted(rows)


def test_write_table_replaces_only_rewritten_partitions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    write_table(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), path,
                partition_by=("k",))
    write_table(spark.createDataFrame([(2, "c")], "k int, v string"), path, partition_by=("k",))
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v").collect()) == [
        (1, "a"), (2, "c")]


def test_canonical_names_and_month_dimension(spark):
    df = spark.createDataFrame([("analiza_mb_2019_05.xlsx",), ("other.xlsx",)], "n string")
    year, month = split_canonical_name(F.col("n"))
    assert [tuple(r) for r in df.select(year, month).collect()] == [(2019, 5), (None, None)]
    months = month_dimension(spark).collect()
    assert len(months) == 12 and (months[0].month_id, months[0].month) == (1, "01")


def test_partitioned_jdbc_read(spark):
    from dealerlake.sources.tables import read_jdbc
    # An in-memory database inside the Spark JVM itself: no server, no port.
    url = "jdbc:derby:memory:dealerlake_test;create=true"
    df = spark.createDataFrame([(i, f"client {i}") for i in range(1, 101)],
                               "CLIENT_ID int, FULL_NAME string")
    df.write.jdbc(url, "CLIENTS", mode="overwrite",
                  properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    back = read_jdbc(spark, url, "CLIENTS", "CLIENT_ID", 1, 100, 4,
                     {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert back.rdd.getNumPartitions() == 4
    assert back.where("CLIENT_ID > 90").count() == 10


def test_ingest_exports_writes_entries_and_quarantine(spark, scratch_dir):
    from dealerlake.plans.timesheets import ingest_exports
    # Made-up export: one good row, one with an impossible date.
    path = os.path.join(scratch_dir, "export.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("user;category;start_date;start_time;end_date;end_time;duration\n")
        fh.write("Ola Nowak;Oferty;2.12.2024;08:00:00;2.12.2024;09:00:00;01:00:00\n")
        fh.write("Ola Nowak;Oferty;31.02.2024;08:00:00;2.12.2024;09:00:00;01:00:00\n")
    entries = ingest_exports(spark, path, os.path.join(scratch_dir, "entries"),
                             os.path.join(scratch_dir, "quarantine"))
    assert [r.duration_seconds for r in entries.collect()] == [3600]
    bad = spark.read.parquet(os.path.join(scratch_dir, "quarantine")).collect()
    assert [(r.start_date, r.failing_column) for r in bad] == [("31.02.2024", "start_date")]


def test_client_load_replaces_the_previous_load(spark, scratch_dir):
    from dealerlake.plans.crm import load_clients
    from dealerlake.sources.tables import CRM_CLIENTS
    table, quarantine = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q")
    first = spark.createDataFrame([(1, "A", "A", "c", "a", "a", "x"),
                                   (2, "B", "B", "c", "a", "a", "x")], CRM_CLIENTS)
    second = spark.createDataFrame([(3, "C", "C", "c", "a", "a", "x"),
                                    (3, "C2", "C2", "c", "a", "a", "x")], CRM_CLIENTS)
    assert load_clients(first, table, quarantine).count() == 2
    assert load_clients(second, table, quarantine).count() == 0
    assert spark.read.parquet(quarantine).count() == 2
