import os
from datetime import datetime

from pyspark.sql import functions as F

from dealerlake.plans import crm, market, tenders, timesheets
from dealerlake.sources.tables import CRM_CLIENTS, CRM_EVENTS, read_table
from dealerlake.streaming import crm as scrm
from dealerlake.streaming import market as smarket
from dealerlake.streaming import tenders as stenders
from dealerlake.streaming import timesheets as stimes
from dealerlake.streaming.batches import run_to_end


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _write_parts(df, folder, parts, order):
    """Write ``df`` in stored order as numbered parquet files, one file per part."""
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order)))
    for p in range(1, parts + 1):
        (ranked.where(F.col("_part") == p).drop("_part").coalesce(1)
         .write.parquet(os.path.join(folder, f"part-{p:03d}")))
    return [os.path.join(folder, f"part-{p:03d}") for p in range(1, parts + 1)]


def test_current_state_over_many_batches_and_a_restart(spark, sf001, scratch_dir):
    events = crm._events(spark, sf001)
    src = os.path.join(scratch_dir, "src")
    _write_parts(events, src, 4, "modified_at")
    stream = scrm.event_stream(spark, f"{src}/*", "*.parquet", max_files_per_trigger=1)
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    run_to_end(scrm.start_current_events(stream, table, ck))
    # A restart on the same checkpoint finds nothing new and changes nothing.
    run_to_end(scrm.start_current_events(scrm.event_stream(spark, f"{src}/*", "*.parquet"), table,
                                        ck))
    assert spark.read.parquet(f"{table}/releases").agg(F.max("number")).first()[0] == 4
    _same(crm.read_current_state(spark, table), crm.merge_events(None, events))


def test_counts_move_with_new_versions_and_ignore_late_old_ones(spark, scratch_dir):
    t = datetime(2025, 1, 14)
    clients = spark.createDataFrame([(1, "S", "F", "c", "a", "a", "r")], CRM_CLIENTS)
    batches = [
        [(1, 1, "offer", "a", "x", "d", t, datetime(2025, 1, 2)),
         (2, 1, "visit", "a", "x", "d", t, datetime(2025, 1, 1))],
        [(1, 1, "visit", "a", "x", "d", t, datetime(2025, 1, 1)),   # older, arrives late
         (2, 1, "VISIT", "B", "x", "d", t, datetime(2025, 1, 3)),   # moves to another group
         (3, 99, "offer", "a", "x", "d", t, datetime(2025, 1, 1))],  # unknown client
        [(2, 99, "visit", "B", "x", "d", t, datetime(2025, 1, 4))],  # client dropped: uncounted
    ]
    src = os.path.join(scratch_dir, "src")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, CRM_EVENTS).coalesce(1).write.parquet(
            os.path.join(src, f"part-{i}"))
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    run_to_end(scrm.start_event_counts(scrm.event_stream(spark, f"{src}/*", "*.parquet", 1), clients,
                                       table, ck))
    got = sorted(tuple(r) for r in scrm.read_event_counts(spark, table).collect())
    assert got == [("a", "offer", 1)]


def test_counts_stream_equals_batch_counts(spark, sf001):
    got = scrm.event_counts_stream_job(spark, sf001)
    cur = crm.with_known_client(crm.current_events(crm._events(spark, sf001)),
                                crm._clients(spark, sf001)).where("event_type_id IS NOT NULL")
    want = cur.groupBy(F.lower("employees_collection").alias("employees_collection"),
                       F.lower("event_type_id").alias("event_type_id")).agg(
        F.count(F.lit(1)).alias("event_count"))
    _same(got, want)


def test_tender_stream_replaces_a_date_with_a_newer_mail(spark, sf001, scratch_dir):
    messages = read_table(spark, sf001, "tender_messages")
    src = os.path.join(scratch_dir, "src")
    # Newest mails first, so later batches bring older mails that must not win, and
    # dates whose newer mail arrives later are replaced.
    _write_parts(messages, src, 3, F.col("id").desc())
    rows = read_table(spark, sf001, "tender_rows")
    stream = (spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", 1)
              .parquet(f"{src}/*"))
    root = os.path.join(scratch_dir, "t")
    run_to_end(stenders.start_tender_report(stream, rows, root, os.path.join(scratch_dir, "ck")))
    _same(stenders.read_tender_report(spark, root, rows.schema), tenders.report_job(spark, sf001))


def test_timesheet_stream_counts_each_file_once(spark, sf001, scratch_dir):
    raw = read_table(spark, sf001, "time_entries")
    src = os.path.join(scratch_dir, "src")
    root, ck = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "ck")
    # The second export lands after the first run; the restart must take only the new
    # file, and a third run with nothing new must change nothing.
    for i, part in enumerate(raw.randomSplit([0.5, 0.5], seed=7)):
        part.coalesce(1).write.option("header", True).option("sep", ";").csv(
            os.path.join(src, f"export-{i}"))
        run_to_end(stimes.start_hours(stimes.export_stream(spark, f"{src}/*", "*.csv"), root, ck))
    run_to_end(stimes.start_hours(stimes.export_stream(spark, f"{src}/*", "*.csv"), root, ck))
    got = stimes.read_hours(spark, root)
    want = timesheets.user_category_hours(timesheets.parse_entries(raw)[0])
    _same(got.select("user", "category", F.round("hours", 9), "entries"),
          want.select("user", "category", F.round("hours", 9), "entries"))
    quarantined = spark.read.parquet(os.path.join(root, "quarantine")).count()
    assert quarantined == timesheets.parse_entries(raw)[1].count()


def test_market_stream_prefers_smaller_paths_arriving_late(spark, sf001, scratch_dir):
    files = read_table(spark, sf001, "market_files")
    src = os.path.join(scratch_dir, "src")
    _write_parts(files, src, 3, F.col("path").desc())
    cells = read_table(spark, sf001, "market_cells")
    stream = (spark.readStream.schema(files.schema).option("maxFilesPerTrigger", 1)
              .parquet(f"{src}/*"))
    root = os.path.join(scratch_dir, "m")
    run_to_end(smarket.start_market_ingest(stream, cells, root, os.path.join(scratch_dir, "ck")))
    _same(smarket.read_market_history(spark, root), market.history_job(spark, sf001))
    _same(smarket.read_ingest_status(spark, root, cells), market.ingest_status_job(spark, sf001))
