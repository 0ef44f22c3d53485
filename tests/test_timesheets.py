import pytest
from pyspark.sql import functions as F

from dealerlake.functions.temporal import day_and_clock
from dealerlake.plans import timesheets as ts
from dealerlake.sources.tables import TIME_ENTRIES
from tests.conftest import table_folders
from tests.oracle import assert_same

REPORTS = [
    (ts.ingest_job, ts.TIMESHEET_INGEST_SQL, False),
    (ts.working_calendar_job, ts.WORKING_CALENDAR_SQL, False),
    (ts.hours_by_user_category_job, ts.HOURS_BY_USER_CATEGORY_SQL, False),
    (ts.unrecorded_hours_job, ts.UNRECORDED_HOURS_SQL, False),
    (ts.daily_averages_job, ts.DAILY_AVERAGES_SQL, False),
    (ts.category_totals_job, ts.CATEGORY_TOTALS_SQL, False),
    (ts.user_totals_job, ts.USER_TOTALS_SQL, False),
    (ts.hours_pivot_job, ts.HOURS_PIVOT_SQL, False),
    (ts.hourly_crosstab_job, ts.HOURLY_CROSSTAB_SQL, False),
    (ts.duration_text_job, ts.DURATION_TEXT_SQL, False),
    (ts.active_user_count_job, ts.ACTIVE_USER_COUNT_SQL, False),
    (ts.hours_by_weekday_job, ts.HOURS_BY_WEEKDAY_SQL, False),
    (ts.overlapping_entries_job, ts.OVERLAPPING_ENTRIES_SQL, False),
    (ts.covered_time_job, ts.COVERED_TIME_SQL, False),
    (ts.preview_job, ts.TIMESHEET_PREVIEW_SQL, True),
]


@pytest.mark.parametrize("folder", table_folders())
@pytest.mark.parametrize("job,sql,ordered", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_report_matches_sql(spark, folder, job, sql, ordered):
    assert assert_same(job(spark, folder), folder, sql, ordered=ordered) > 0


def _raw(spark, rows):
    return spark.createDataFrame(rows, TIME_ENTRIES)


def test_parsing_is_strict_and_quarantines_with_the_failing_column(spark):
    raw = _raw(spark, [("u", "Oferty", "2.12.2024", "08:00:00", "2.12.2024", "09:00:00", "25:30:00"),
                       ("u", "Oferty", "31.02.2024", "08:00:00", "1.03.2024", "09:00:00", "01:00:00"),
                       ("u", "Oferty", "3.12.2024", "24:00:00", "3.12.2024", "09:00:00", "01:00:00"),
                       ("u", "Oferty", "3.12.2024", "08:00:00", "3.12.2024", "09:00:00", None),
                       ("u", "Oferty", "3.12.2024", "08:00:00", "3.12.2024", "09:00:00", "1:5:00")])
    entries, quarantine = ts.parse_entries(raw)
    got = entries.orderBy("duration_seconds").collect()
    assert [(str(r.start_date), r.duration_seconds) for r in got] == [
        ("2024-12-03", None), ("2024-12-02", 91800)]
    assert sorted(r.failing_column for r in quarantine.collect()) == [
        "duration", "start_date", "start_time"]


def test_day_and_clock_text(spark):
    df = spark.createDataFrame([(91800,), (0,)], "s long")
    assert [r.t for r in df.select(day_and_clock("s").alias("t")).collect()] == [
        "1 days 01:30:00", "0 days 00:00:00"]


def test_expected_hours_and_overtime(spark):
    # Thursday, Friday and Saturday are logged: 8 + 5 + 8 = 21 expected hours.
    raw = _raw(spark, [("u", "Oferty", "5.12.2024", "08:00:00", "5.12.2024", "16:00:00", "10:00:00"),
                       ("u", "Oferty", "6.12.2024", "08:00:00", "6.12.2024", "16:00:00", "10:00:00"),
                       ("u", "Oferty", "7.12.2024", "08:00:00", "7.12.2024", "10:00:00", "02:00:00")])
    entries, _ = ts.parse_entries(raw)
    cal = ts.working_calendar(entries).first()
    assert (cal.fridays, cal.other_days, cal.expected_hours) == (1, 2, 21)
    row = ts.unrecorded_hours(entries).first()
    assert (row.reported_hours, row.unrecorded_hours) == (22.0, -1.0)


def test_user_totals_exact_against_rounded_parts(spark):
    raw = _raw(spark, [("u", c, "5.12.2024", "08:00:00", "5.12.2024", "08:20:00", "00:20:00")
                       for c in ("Oferty", "Serwis", "Raporty")])
    entries, _ = ts.parse_entries(raw)
    row = ts.user_totals(entries).first()
    assert (row.hours, row.hours_from_rounded) == (1.0, 0.99)


def test_shares_add_up_to_100_before_rounding(spark, sf001):
    per = ts.user_category_hours(ts._entries(spark, sf001))
    w = per.groupBy("user").agg(F.sum("hours").alias("t"))
    shares = per.join(w, "user").where("t > 0").groupBy("user").agg(
        F.sum(F.col("hours") / F.col("t") * 100).alias("s"))
    assert all(abs(r.s - 100) < 1e-9 for r in shares.collect())


def test_bins_use_end_hour_and_are_zero_filled(spark):
    raw = _raw(spark, [("u", "Oferty", "5.12.2024", "07:00:00", "5.12.2024", t, "00:10:00")
                       for t in ("07:59:00", "08:00:00", "16:59:00", "17:00:00")])
    entries, _ = ts.parse_entries(raw)
    out = {r.bin: r.entries for r in ts.hourly_crosstab(entries).collect()}
    assert len(out) == 9 and out["8:00"] == 1 and out["16:00"] == 1 and out["12:00"] == 0


def test_overlaps_equal_those_of_all_pairs(spark):
    import random
    rng = random.Random(1)
    rows = []
    for _ in range(400):
        user = rng.choice(["busy", "busy", "busy", "other"])
        day, hour, length = rng.randrange(1, 6), rng.randrange(20), rng.randrange(0, 30)
        end_day, end_hour = day + (hour + length) // 24, (hour + length) % 24
        rows.append((user, rng.choice(["Oferty", None]), f"{day}.12.2024", f"{hour:02d}:00:00",
                     f"{end_day}.12.2024", f"{end_hour:02d}:00:00", "01:00:00"))
    rows += rows[:5]
    entries, _ = ts.parse_entries(_raw(spark, rows))
    got = sorted((r.user, str(r.category), r.start_at, r.end_at, r.overlaps)
                 for r in ts.overlapping_entries(entries).collect())
    spans = [(r.user, str(r.category), r.s, r.end_at) for r in entries.withColumn(
        "s", F.expr("timestampadd(SECOND, start_seconds, cast(start_date as timestamp_ntz))")).collect()]
    spans = [s for s in spans if s[3] > s[2]]
    expected = []
    for i, a in enumerate(spans):
        n = sum(1 for j, b in enumerate(spans)
                if i != j and a[0] == b[0] and a[2] < b[3] and b[2] < a[3])
        if n:
            expected.append((*a, n))
    assert got == sorted(expected)


def test_overlaps_need_no_join(spark, sf001):
    # A join may send the totals of all users and days to the driver.
    plan = ts.overlapping_entries_job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "Join" not in plan
