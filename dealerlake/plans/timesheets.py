"""Time-tracking analysis: hours per user and category against the expected hours.

Exports come as ``;``-separated text with day.month.year dates, ``HH:MM:SS`` clock times
and ``H:MM:SS`` durations (hours may exceed 23). Parsing is strict: a row with a date,
time or duration that does not parse goes to a quarantine with the failing column
instead of stopping the load.

Expected hours come from the shared working calendar: every day on which anyone logged
time counts, Fridays at 5 hours and other days at 8.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.functions.numeric import round_half_even
from dealerlake.functions.temporal import (at_seconds, day_and_clock, parse_clock_seconds,
                                           parse_day_month_year, parse_duration_seconds,
                                           weekday_name, weekday_number)
from dealerlake.operators.expand import expand_units
from dealerlake.operators.relational import first_rows, last_rows, share_of_group, sum_by
from dealerlake.session import job_dir
from dealerlake.sources.tables import read_delimited, read_table

FRIDAY_HOURS = 5
OTHER_DAY_HOURS = 8

# Categories shown, in this order, in the user-by-category hours chart.
CHART_CATEGORIES = ("Oferty", "Spotkania", "Administracja", "Szkolenia", "Serwis", "Raporty",
                    "Telefony", "Przetargi")

PARSED_COLUMNS = ["user", "category", "start_date", "start_seconds", "end_date", "end_seconds",
                  "duration_seconds", "end_at"]


# ---------------------------------------------------------------- ingest

def _parsed_columns(raw: DataFrame) -> DataFrame:
    return raw.select(
        "user", "category",
        parse_day_month_year("start_date").alias("start_date"),
        parse_clock_seconds("start_time").alias("start_seconds"),
        parse_day_month_year("end_date").alias("end_date"),
        parse_clock_seconds("end_time").alias("end_seconds"),
        parse_duration_seconds("duration").alias("duration_seconds"),
        F.col("start_date").alias("_start_date_text"), F.col("start_time").alias("_start_time_text"),
        F.col("end_date").alias("_end_date_text"), F.col("end_time").alias("_end_time_text"),
        F.col("duration").alias("_duration_text"))


def _failing_column() -> Column:
    return (F.when(F.col("start_date").isNull(), F.lit("start_date"))
            .when(F.col("start_seconds").isNull(), F.lit("start_time"))
            .when(F.col("end_date").isNull(), F.lit("end_date"))
            .when(F.col("end_seconds").isNull(), F.lit("end_time"))
            .when(F.col("duration_seconds").isNull() & F.col("_duration_text").isNotNull(),
                  F.lit("duration")))


def parse_entries(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse raw export rows into typed entries and a quarantine of rows that fail.

    Entries: ``start_date``/``end_date`` dates, ``start_seconds``/``end_seconds`` seconds
    since midnight, ``duration_seconds`` (NULL when the duration is missing) and ``end_at``.
    Quarantine: the raw text columns plus ``failing_column``. Repeated rows are kept.
    """
    tagged = _parsed_columns(raw).withColumn("failing_column", _failing_column())
    entries = (tagged.where(F.col("failing_column").isNull())
               .withColumn("end_at", at_seconds("end_date", "end_seconds"))
               .select(*PARSED_COLUMNS))
    quarantine = tagged.where(F.col("failing_column").isNotNull()).select(
        "user", "category", F.col("_start_date_text").alias("start_date"),
        F.col("_start_time_text").alias("start_time"), F.col("_end_date_text").alias("end_date"),
        F.col("_end_time_text").alias("end_time"), F.col("_duration_text").alias("duration"),
        "failing_column")
    return entries, quarantine


def ingest_exports(spark: SparkSession, export_path: str, entries_path: str,
                   quarantine_path: str) -> DataFrame:
    """Read ``;``-separated exports, write parsed entries and the quarantine, return entries."""
    return write_entries(read_delimited(spark, export_path), entries_path, quarantine_path)


def write_entries(raw: DataFrame, entries_path: str, quarantine_path: str) -> DataFrame:
    entries, quarantine = parse_entries(raw)
    entries.write.mode("overwrite").parquet(entries_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return raw.sparkSession.read.parquet(entries_path)


# ---------------------------------------------------------------- calendar and totals

def _calendar_from_days(days: DataFrame) -> DataFrame:
    is_friday = F.weekday("start_date") == 4
    return days.agg(
        F.count(F.when(is_friday, 1)).alias("fridays"),
        F.count(F.when(~is_friday, 1)).alias("other_days")
    ).select("fridays", "other_days",
             (F.col("fridays") + F.col("other_days")).alias("working_days"),
             (F.col("fridays") * FRIDAY_HOURS + F.col("other_days") * OTHER_DAY_HOURS)
             .cast("long").alias("expected_hours"))


def working_calendar(entries: DataFrame) -> DataFrame:
    """Fridays, other days and expected hours over the days anyone logged time (one row)."""
    days = entries.select("start_date").where(F.col("start_date").isNotNull()).distinct()
    return _calendar_from_days(days)


def _hours(seconds: Column) -> Column:
    return F.coalesce(F.sum(seconds), F.lit(0)) / F.lit(3600.0)


def _categorised(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("user").isNotNull() & F.col("category").isNotNull())


def user_category_hours(entries: DataFrame) -> DataFrame:
    """Unrounded hours and entry counts per user and category (NULL user/category dropped)."""
    return (_categorised(entries).groupBy("user", "category")
            .agg(_hours(F.col("duration_seconds")).alias("hours"),
                 F.count("duration_seconds").alias("entries")))


def seconds_by_user_category(entries: DataFrame) -> DataFrame:
    """Logged seconds per user and category: NULL keys dropped, all-NULL groups give 0."""
    return sum_by(entries, ["user", "category"], "duration_seconds", "total_seconds")


def _rounded_user_category(entries: DataFrame) -> DataFrame:
    per = user_category_hours(entries)
    return per.select(
        "user", "category",
        round_half_even("hours", 2).alias("hours"), "entries",
        round_half_even(share_of_group(per, ["user"], "hours"), 2).alias("percentage"))


def hours_by_user_category(entries: DataFrame) -> DataFrame:
    """Hours, entries and share of the user's categorised time, rounded to two decimals."""
    out = _rounded_user_category(entries)
    return out.orderBy(F.col("user").asc_nulls_first(), F.col("hours").desc())


def _user_days(entries: DataFrame) -> DataFrame:
    """Seconds per (user, start day): one pass that feeds both the calendar and the totals."""
    return entries.groupBy("user", "start_date").agg(
        F.sum("duration_seconds").alias("_seconds"))


def _reported_and_calendar(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    per_day = _user_days(entries)
    reported = (per_day.where(F.col("user").isNotNull()).groupBy("user")
                .agg(_hours(F.col("_seconds")).alias("reported")))
    days = per_day.select("start_date").where(F.col("start_date").isNotNull()).distinct()
    return reported, _calendar_from_days(days)


def unrecorded_hours(entries: DataFrame) -> DataFrame:
    """Per user, reported hours against the calendar's expected hours (one decimal)."""
    reported, cal = _reported_and_calendar(entries)
    expected = cal.select(F.col("expected_hours").cast("double")).scalar()
    return reported.select(
        "user", round_half_even("reported", 1).alias("reported_hours"),
        expected.alias("expected_hours"),
        round_half_even(expected - F.col("reported"), 1).alias("unrecorded_hours"))


def daily_averages(entries: DataFrame) -> DataFrame:
    """Expected, reported and unrecorded hours per shared working day, unrounded."""
    reported, cal = _reported_and_calendar(entries)
    expected = cal.select(F.col("expected_hours").cast("double")).scalar()
    days = cal.select(F.col("working_days").cast("double")).scalar()
    return reported.select(
        "user", F.try_divide(expected, days).alias("daily_expected"),
        F.try_divide(F.col("reported"), days).alias("daily_reported"),
        F.try_divide(expected - F.col("reported"), days).alias("daily_unrecorded"))


def category_totals(entries: DataFrame) -> DataFrame:
    """Hours, entries and share per category plus a grand-total row (category NULL).

    Hours add up the already rounded per-user figures, exactly in decimal, as a chart
    built from the per-user table would.
    """
    per = _rounded_user_category(entries).select(
        "category", F.col("hours").cast("decimal(30,2)").alias("hours"), "entries")
    rolled = (per.rollup("category")
              .agg(F.sum("hours").alias("hours"), F.sum("entries").alias("entries"),
                   F.grouping("category").alias("_g"))
              .select("category", (F.col("_g") == 1).alias("is_total"), "hours", "entries"))
    grand = per.agg(F.sum("hours").cast("double")).scalar()
    return rolled.select(
        "category", "is_total", F.col("hours").cast("double").alias("hours"),
        F.col("entries").cast("long").alias("entries"),
        F.when(F.col("is_total"), F.lit(100.0))
        .otherwise(round_half_even(F.try_divide(F.col("hours").cast("double"),
                                                F.nullif(grand, F.lit(0.0))) * 100, 2))
        .alias("share"))


def user_totals(entries: DataFrame) -> DataFrame:
    """Categorised hours per user from exact sums and from the rounded category figures."""
    per = user_category_hours(entries)
    return (per.groupBy("user").agg(
        round_half_even(F.sum("hours"), 2).alias("hours"),
        F.sum(round_half_even("hours", 2).cast("decimal(30,2)")).cast("double")
        .alias("hours_from_rounded")))


def hours_pivot(entries: DataFrame, categories: Sequence[str] = CHART_CATEGORIES) -> DataFrame:
    """One row per user, one column of rounded hours per chart category (NULL if none)."""
    per = _rounded_user_category(entries)
    return per.groupBy("user").pivot("category", list(categories)).agg(F.first("hours"))


def hourly_crosstab(entries: DataFrame, first_hour: int = 8, last_hour: int = 16) -> DataFrame:
    """Entries per user, category and end-hour bin; every pair gets all bins, zero-filled.

    One aggregation counts entries per (user, category, bin), with entries outside the
    bins kept under a NULL bin so their pair still appears; the grid of bins is built
    from that small result.
    """
    hour = F.floor(F.col("end_seconds") / 3600).cast("int")
    binned = F.when(hour.between(first_hour, last_hour), hour)
    counts = (_categorised(entries).groupBy("user", "category", binned.alias("bin_no"))
              .agg(F.count(F.lit(1)).alias("entries")))
    grid = (counts.select("user", "category").distinct()
            .withColumn("bin_no", F.explode(F.sequence(F.lit(first_hour), F.lit(last_hour)))))
    out = grid.join(counts.where(F.col("bin_no").isNotNull()), ["user", "category", "bin_no"],
                    "left")
    return out.select("user", "category", "bin_no",
                      F.concat(F.col("bin_no").cast("string"), F.lit(":00")).alias("bin"),
                      F.coalesce("entries", F.lit(0)).cast("long").alias("entries"))


def duration_text(entries: DataFrame) -> DataFrame:
    """Summed time per user and category as ``D days HH:MM:SS``."""
    per = seconds_by_user_category(entries).withColumn(
        "total_seconds", F.col("total_seconds").cast("long"))
    return per.withColumn("total_text", day_and_clock("total_seconds"))


PREVIEW_ORDER = ["start_date", "start_seconds", "user", "category", "end_date", "end_seconds",
                 "duration_seconds"]


def preview(entries: DataFrame, n: int = 5) -> DataFrame:
    """First and last ``n`` entries in a stated order, positions 1..n and -n..-1.

    Both ends are top-k selections; the table is never sorted as a whole.
    """
    cols = ["user", "category", "start_date", "start_seconds", "end_date", "end_seconds",
            "duration_seconds"]
    rows = entries.select(*cols)
    forward = [F.col(c).asc_nulls_last() for c in PREVIEW_ORDER]
    backward = [F.col(c).desc_nulls_first() for c in PREVIEW_ORDER]
    head = first_rows(rows, PREVIEW_ORDER, n).withColumn(
        "position", F.row_number().over(Window.orderBy(*forward)))
    tail = last_rows(rows, PREVIEW_ORDER, n).withColumn(
        "position", -F.row_number().over(Window.orderBy(*backward)))
    return head.unionByName(tail).select("position", *cols).orderBy("position")


def active_user_count(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL users over raw export rows (compared exactly)."""
    return raw.agg(F.count_distinct("user").alias("users"))


def hours_by_weekday(entries: DataFrame) -> DataFrame:
    """Hours and entries per user and weekday of the start date."""
    ev = entries.where(F.col("user").isNotNull())
    out = ev.groupBy("user", weekday_number("start_date").alias("weekday_no"),
                     weekday_name("start_date").alias("weekday")).agg(
        round_half_even(_hours(F.col("duration_seconds")), 2).alias("hours"),
        F.count(F.lit(1)).alias("entries"))
    return out.select("user", F.col("weekday_no").cast("int"), "weekday", "hours", "entries")


# ---------------------------------------------------------------- overlaps

def overlapping_entries(entries: DataFrame) -> DataFrame:
    """Entries that overlap other entries of the same user, with the number of those.

    An entry overlaps all entries that start before its end, but for those that end by its start and
    itself. Both numbers are running counts over the user's sorted moments: counts within a day,
    which begin with the totals of earlier days. So neither pairs nor joins are needed, and a user's
    entries are spread over tasks by day. Entries that only touch don't overlap; entries that don't
    end after their start are left out, as are those without a user. Repeated entries overlap each
    other and are all returned.
    """
    spans = (entries.withColumn("start_at", at_seconds("start_date", "start_seconds"))
             .where(F.col("user").isNotNull() & (F.col("end_at") > F.col("start_at")))
             .groupBy("user", "category", "start_at", "end_at").agg(F.count(F.lit(1)).alias("copies")))
    moments = (spans.select("*", F.explode(F.array(
        F.struct(F.col("start_at").alias("at"), F.lit(True).alias("is_start")),
        F.struct(F.col("end_at").alias("at"), F.lit(False).alias("is_start")))).alias("m"))
        .select("user", "category", "start_at", "end_at", "copies", "m.at", "m.is_start",
                F.col("m.at").cast("date").alias("day"),
                F.when(F.col("m.is_start"), F.col("copies")).otherwise(0).alias("starts"),
                F.when(F.col("m.is_start"), 0).otherwise(F.col("copies")).alias("ends")))
    earlier = Window.partitionBy("user").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (moments.groupBy("user", "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
               .select("user", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c)
                                        for c in ("starts", "ends")]))
    # A day begins with what is carried into it (no moment); at one moment, ends come before starts.
    so_far = (Window.partitionBy("user", "day").orderBy("at", "is_start")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (moments.unionByName(carried, allowMissingColumns=True)
             .withColumn("started", F.sum("starts").over(so_far))
             .withColumn("ended", F.sum("ends").over(so_far)).where(F.col("at").isNotNull())
             .groupBy("user", "category", "start_at", "end_at")
             .agg(F.max("copies").cast("double").alias("copies"),
                  (F.sum(F.when(F.col("is_start"), -F.col("ended")).otherwise(F.col("started"))) - 1)
                  .alias("overlaps")).where(F.col("overlaps") > 0))
    return expand_units(found, "copies").select("user", "category", "start_at", "end_at", "overlaps")


def covered_time(entries: DataFrame) -> DataFrame:
    """Per user and day: seconds logged, seconds covered by any entry, and gaps in between.

    An entry past midnight counts on each day for its part there; entries that don't end after
    their start are left out. Entries are first joined by their first second on a day, so at most
    86,400 rows per user and day are put in order, however often entries are repeated.
    """
    start_at = at_seconds("start_date", "start_seconds")
    last_day = (F.col("end_at") - F.expr("INTERVAL 1 SECOND")).cast("date")
    days = F.sequence("start_date", last_day, F.expr("INTERVAL 1 DAY"))
    end_day = F.col("end_at").cast("date")
    end_seconds = F.hour("end_at") * 3600 + F.minute("end_at") * 60 + F.second("end_at")
    parts = entries.where(F.col("end_at") > start_at).select(
        "user", "start_date", "start_seconds", end_day.alias("_end_day"),
        end_seconds.alias("_end_seconds"), F.explode(days).alias("day")).select(
        "user", "day",
        F.when(F.col("day") == F.col("start_date"), F.col("start_seconds")).otherwise(0).alias("a"),
        F.when(F.col("day") == F.col("_end_day"), F.col("_end_seconds")).otherwise(86_400).alias("b"))
    starts = parts.groupBy("user", "day", "a").agg(F.max("b").alias("b"),
                                                   F.sum(F.col("b") - F.col("a")).alias("logged"))
    before = Window.partitionBy("user", "day").orderBy("a").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.col("b") - F.greatest("a", F.max("b").over(before)), F.lit(0))
    return (starts.withColumn("new", new.cast("long")).groupBy("user", "day").agg(
        F.sum("logged").alias("logged_seconds"), F.sum("new").alias("covered_seconds"),
        (F.max("b") - F.min("a") - F.sum("new")).cast("long").alias("gap_seconds")))


# ---------------------------------------------------------------- jobs over a folder

def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "time_entries")


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    return parse_entries(_raw(spark, folder))[0]


def ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the parsed entries and the quarantine, and return the entries."""
    path = job_dir(spark, "time-entries")
    return write_entries(_raw(spark, folder), f"{path}/entries", f"{path}/quarantine")


def overlapping_entries_job(spark: SparkSession, folder: str) -> DataFrame:
    return overlapping_entries(_entries(spark, folder))


def covered_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return covered_time(_entries(spark, folder))


def working_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    return working_calendar(_entries(spark, folder))


def hours_by_user_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return hours_by_user_category(_entries(spark, folder))


def unrecorded_hours_job(spark: SparkSession, folder: str) -> DataFrame:
    return unrecorded_hours(_entries(spark, folder))


def daily_averages_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_averages(_entries(spark, folder))


def category_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_totals(_entries(spark, folder))


def user_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_totals(_entries(spark, folder))


def hours_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    return hours_pivot(_entries(spark, folder))


def hourly_crosstab_job(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_crosstab(_entries(spark, folder))


def duration_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return duration_text(_entries(spark, folder))


def preview_job(spark: SparkSession, folder: str) -> DataFrame:
    return preview(_entries(spark, folder))


def active_user_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return active_user_count(_raw(spark, folder))


def hours_by_weekday_job(spark: SparkSession, folder: str) -> DataFrame:
    return hours_by_weekday(_entries(spark, folder))


# ---------------------------------------------------------------- the same reports in SQL
# The same reports in plain SQL over the raw ``time_entries`` table (DuckDB dialect),
# used by the tests as an independent statement of what each report returns.

PARSED_ENTRIES_SQL = r"""
WITH p AS (
  SELECT "user", category,
    CASE WHEN regexp_matches(start_date, '^\d{1,2}\.\d{1,2}\.\d{4}$')
         THEN CAST(try_strptime(start_date, '%d.%m.%Y') AS DATE) END AS start_date,
    CASE WHEN regexp_matches(start_time, '^\d{1,2}:\d{2}:\d{2}$')
          AND CAST(split_part(start_time, ':', 1) AS INT) < 24
          AND CAST(split_part(start_time, ':', 2) AS INT) < 60
          AND CAST(split_part(start_time, ':', 3) AS INT) < 60
         THEN CAST(split_part(start_time, ':', 1) AS INT) * 3600
            + CAST(split_part(start_time, ':', 2) AS INT) * 60
            + CAST(split_part(start_time, ':', 3) AS INT) END AS start_seconds,
    CASE WHEN regexp_matches(end_date, '^\d{1,2}\.\d{1,2}\.\d{4}$')
         THEN CAST(try_strptime(end_date, '%d.%m.%Y') AS DATE) END AS end_date,
    CASE WHEN regexp_matches(end_time, '^\d{1,2}:\d{2}:\d{2}$')
          AND CAST(split_part(end_time, ':', 1) AS INT) < 24
          AND CAST(split_part(end_time, ':', 2) AS INT) < 60
          AND CAST(split_part(end_time, ':', 3) AS INT) < 60
         THEN CAST(split_part(end_time, ':', 1) AS INT) * 3600
            + CAST(split_part(end_time, ':', 2) AS INT) * 60
            + CAST(split_part(end_time, ':', 3) AS INT) END AS end_seconds,
    CASE WHEN regexp_matches(duration, '^\d+:\d{2}:\d{2}$')
          AND CAST(split_part(duration, ':', 2) AS INT) < 60
          AND CAST(split_part(duration, ':', 3) AS INT) < 60
         THEN CAST(split_part(duration, ':', 1) AS BIGINT) * 3600
            + CAST(split_part(duration, ':', 2) AS BIGINT) * 60
            + CAST(split_part(duration, ':', 3) AS BIGINT) END AS duration_seconds,
    duration AS duration_text
  FROM time_entries)
SELECT "user", category, start_date, start_seconds, end_date, end_seconds, duration_seconds,
       CAST(end_date AS TIMESTAMP) + to_seconds(end_seconds) AS end_at
FROM p
WHERE start_date IS NOT NULL AND start_seconds IS NOT NULL AND end_date IS NOT NULL
  AND end_seconds IS NOT NULL AND (duration_seconds IS NOT NULL OR duration_text IS NULL)
"""

TIMESHEET_INGEST_SQL = PARSED_ENTRIES_SQL

OVERLAPPING_ENTRIES_SQL = f"""
WITH e AS (SELECT row_number() OVER () AS i, "user", category,
                  start_date + to_seconds(start_seconds) AS start_at, end_at FROM ({PARSED_ENTRIES_SQL})),
s AS (SELECT * FROM e WHERE end_at > start_at)
SELECT any_value(a."user") AS "user", any_value(a.category) AS category, any_value(a.start_at) AS start_at,
       any_value(a.end_at) AS end_at, count(*) AS overlaps
FROM s a JOIN s b ON a."user" = b."user" AND a.i <> b.i AND a.start_at < b.end_at AND b.start_at < a.end_at
GROUP BY a.i
"""

# Counts single seconds.
COVERED_TIME_SQL = f"""
WITH e AS (SELECT "user", start_date + to_seconds(start_seconds) AS start_at, end_at FROM ({PARSED_ENTRIES_SQL})),
d AS (SELECT *, unnest(generate_series(date_trunc('day', start_at), end_at, INTERVAL 1 DAY)) AS midnight
      FROM e WHERE end_at > start_at),
p AS (SELECT "user", CAST(midnight AS DATE) AS day,
             CAST(epoch(greatest(start_at, midnight)) - epoch(midnight) AS BIGINT) AS a,
             CAST(epoch(least(end_at, midnight + INTERVAL 1 DAY)) - epoch(midnight) AS BIGINT) AS b FROM d),
l AS (SELECT "user", day, CAST(sum(b - a) AS BIGINT) AS logged_seconds FROM p WHERE b > a GROUP BY 1, 2),
s AS (SELECT DISTINCT "user", day, unnest(range(a, b)) AS s FROM (SELECT DISTINCT * FROM p)),
c AS (SELECT "user", day, count(*) AS covered_seconds, max(s) - min(s) + 1 - count(*) AS gap_seconds FROM s GROUP BY 1, 2)
SELECT l."user", l.day, logged_seconds, covered_seconds, gap_seconds
FROM l JOIN c ON l."user" IS NOT DISTINCT FROM c."user" AND l.day = c.day
"""

WORKING_CALENDAR_SQL = f"""
WITH e AS ({PARSED_ENTRIES_SQL}), d AS (SELECT DISTINCT start_date FROM e)
SELECT count(*) FILTER (WHERE isodow(start_date) = 5) AS fridays,
       count(*) FILTER (WHERE isodow(start_date) <> 5) AS other_days,
       count(*) AS working_days,
       CAST(5 * count(*) FILTER (WHERE isodow(start_date) = 5)
          + 8 * count(*) FILTER (WHERE isodow(start_date) <> 5) AS BIGINT) AS expected_hours
FROM d
"""

_USER_CATEGORY_SQL = f"""
WITH e AS ({PARSED_ENTRIES_SQL}),
uc AS (SELECT "user", category, coalesce(sum(duration_seconds), 0) / 3600.0 AS hours,
              count(duration_seconds) AS entries
       FROM e WHERE "user" IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2),
r AS (SELECT "user", category, round_even(hours * 100, 0) / 100 AS hours, entries,
             round_even(hours / nullif(sum(hours) OVER (PARTITION BY "user"), 0) * 100 * 100, 0) / 100
               AS percentage,
             hours AS raw_hours
      FROM uc)
"""

HOURS_BY_USER_CATEGORY_SQL = _USER_CATEGORY_SQL + """
SELECT "user", category, hours, entries, percentage FROM r ORDER BY "user", hours DESC
"""

_REPORTED_SQL = f"""
WITH e AS ({PARSED_ENTRIES_SQL}),
rep AS (SELECT "user", coalesce(sum(duration_seconds), 0) / 3600.0 AS reported
        FROM e WHERE "user" IS NOT NULL GROUP BY 1),
d AS (SELECT DISTINCT start_date FROM e),
cal AS (SELECT count(*) AS working_days,
               5 * count(*) FILTER (WHERE isodow(start_date) = 5)
             + 8 * count(*) FILTER (WHERE isodow(start_date) <> 5) AS expected FROM d)
"""

UNRECORDED_HOURS_SQL = _REPORTED_SQL + """
SELECT "user", round_even(reported * 10, 0) / 10 AS reported_hours,
       CAST(expected AS DOUBLE) AS expected_hours,
       round_even((expected - reported) * 10, 0) / 10 AS unrecorded_hours
FROM rep, cal
"""

DAILY_AVERAGES_SQL = _REPORTED_SQL + """
SELECT "user", expected / working_days AS daily_expected, reported / working_days AS daily_reported,
       (expected - reported) / working_days AS daily_unrecorded
FROM rep, cal
"""

CATEGORY_TOTALS_SQL = _USER_CATEGORY_SQL + """,
c AS (SELECT category, sum(CAST(hours AS DECIMAL(30, 2))) AS hours, sum(entries) AS entries FROM r GROUP BY 1),
t AS (SELECT sum(hours) AS total, sum(entries) AS entries FROM c)
SELECT category, false AS is_total, CAST(c.hours AS DOUBLE) AS hours, CAST(c.entries AS BIGINT) AS entries,
       round_even(CAST(c.hours AS DOUBLE) / nullif(CAST(t.total AS DOUBLE), 0) * 100 * 100, 0) / 100 AS share
FROM c, t
UNION ALL
SELECT NULL, true, CAST(total AS DOUBLE), CAST(entries AS BIGINT), 100.0 FROM t
"""

USER_TOTALS_SQL = _USER_CATEGORY_SQL + """
SELECT "user", round_even(sum(raw_hours) * 100, 0) / 100 AS hours,
       CAST(sum(CAST(hours AS DECIMAL(30, 2))) AS DOUBLE) AS hours_from_rounded
FROM r GROUP BY 1
"""

HOURS_PIVOT_SQL = _USER_CATEGORY_SQL + """
SELECT "user",
  max(hours) FILTER (WHERE category = 'Oferty') AS "Oferty",
  max(hours) FILTER (WHERE category = 'Spotkania') AS "Spotkania",
  max(hours) FILTER (WHERE category = 'Administracja') AS "Administracja",
  max(hours) FILTER (WHERE category = 'Szkolenia') AS "Szkolenia",
  max(hours) FILTER (WHERE category = 'Serwis') AS "Serwis",
  max(hours) FILTER (WHERE category = 'Raporty') AS "Raporty",
  max(hours) FILTER (WHERE category = 'Telefony') AS "Telefony",
  max(hours) FILTER (WHERE category = 'Przetargi') AS "Przetargi"
FROM r GROUP BY 1
"""

HOURLY_CROSSTAB_SQL = f"""
WITH e AS ({PARSED_ENTRIES_SQL}),
c AS (SELECT "user", category FROM e WHERE "user" IS NOT NULL AND category IS NOT NULL),
pairs AS (SELECT DISTINCT "user", category FROM c),
bins AS (SELECT CAST(b AS INTEGER) AS bin_no FROM range(8, 17) t(b)),
counts AS (SELECT "user", category, CAST(floor(end_seconds / 3600) AS INTEGER) AS bin_no, count(*) AS n
           FROM e WHERE "user" IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2, 3)
SELECT p."user", p.category, b.bin_no, CAST(b.bin_no AS VARCHAR) || ':00' AS bin,
       CAST(coalesce(counts.n, 0) AS BIGINT) AS entries
FROM pairs p CROSS JOIN bins b
LEFT JOIN counts ON counts."user" = p."user" AND counts.category = p.category AND counts.bin_no = b.bin_no
"""

DURATION_TEXT_SQL = f"""
WITH e AS ({PARSED_ENTRIES_SQL}),
s AS (SELECT "user", category, CAST(coalesce(sum(duration_seconds), 0) AS BIGINT) AS total_seconds
      FROM e WHERE "user" IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2)
SELECT "user", category, total_seconds,
       printf('%d days %02d:%02d:%02d', total_seconds // 86400, (total_seconds % 86400) // 3600,
              (total_seconds % 3600) // 60, total_seconds % 60) AS total_text
FROM s
"""

ACTIVE_USER_COUNT_SQL = 'SELECT count(DISTINCT "user") AS users FROM time_entries'

HOURS_BY_WEEKDAY_SQL = f"""
WITH e AS ({PARSED_ENTRIES_SQL})
SELECT "user", CAST(isodow(start_date) AS INTEGER) AS weekday_no, dayname(start_date) AS weekday,
       round_even(coalesce(sum(duration_seconds), 0) / 3600.0 * 100, 0) / 100 AS hours,
       count(*) AS entries
FROM e WHERE "user" IS NOT NULL GROUP BY 1, 2, 3
"""

TIMESHEET_PREVIEW_SQL = f"""
WITH e AS ({PARSED_ENTRIES_SQL}),
o AS (SELECT "user", category, start_date, start_seconds, end_date, end_seconds, duration_seconds,
             row_number() OVER (ORDER BY start_date NULLS LAST, start_seconds NULLS LAST, "user" NULLS LAST,
                 category NULLS LAST, end_date NULLS LAST, end_seconds NULLS LAST, duration_seconds NULLS LAST) AS pos,
             count(*) OVER () AS n
      FROM e)
SELECT CAST(CASE WHEN pos <= 5 THEN pos END AS INTEGER) AS position, "user", category, start_date, start_seconds,
       end_date, end_seconds, duration_seconds FROM o WHERE pos <= 5
UNION ALL
SELECT CAST(pos - n - 1 AS INTEGER), "user", category, start_date, start_seconds, end_date, end_seconds,
       duration_seconds FROM o WHERE pos > n - 5
ORDER BY 1
"""

USER_CATEGORY_HOURS_SQL = f"""
WITH e AS ({PARSED_ENTRIES_SQL})
SELECT "user", category, coalesce(sum(duration_seconds), 0) / 3600.0 AS hours,
       count(duration_seconds) AS entries
FROM e WHERE "user" IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
"""
