from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dealerlake.plans import crm
from dealerlake.sources.tables import CRM_CLIENTS, CRM_EVENTS
from tests.conftest import table_folders
from tests.oracle import assert_same, duck_rows

REPORTS = [
    (crm.client_directory_job, crm.CLIENT_DIRECTORY_SQL, True),
    (crm.clients_load_job, crm.CLIENTS_LOAD_SQL, False),
    (crm.event_counts_job, crm.EVENT_COUNTS_SQL, True),
    (crm.employee_events_job, crm.EMPLOYEE_EVENTS_SQL, False),
    (crm.event_search_job, crm.EVENT_SEARCH_SQL, False),
    (crm.client_offers_job, crm.CLIENT_OFFERS_SQL, False),
    (crm.support_kpis_job, crm.SUPPORT_KPIS_SQL, True),
    (crm.on_behalf_kpis_job, crm.ON_BEHALF_KPIS_SQL, True),
    (crm.weekly_kpis_job, crm.WEEKLY_KPIS_SQL, False),
    (crm.orphan_events_job, crm.ORPHAN_EVENTS_SQL, False),
    (crm.monthly_activity_job, crm.MONTHLY_ACTIVITY_SQL, False),
    (crm.rep_leaderboard_job, crm.REP_LEADERBOARD_SQL, False),
    (crm.events_merge_job, crm.EVENTS_MERGE_SQL, False),
    (crm.client_last_contact_job, crm.CLIENT_LAST_CONTACT_SQL, False),
    (crm.staff_daily_activity_job, crm.STAFF_DAILY_ACTIVITY_SQL, False),
    (crm.support_report_job, crm.SUPPORT_REPORT_SQL, False),
    (crm.offer_followup_job, crm.OFFER_FOLLOWUP_SQL, False),
]


@pytest.mark.parametrize("folder", table_folders())
@pytest.mark.parametrize("job,sql,ordered", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_report_matches_sql(spark, folder, job, sql, ordered):
    assert assert_same(job(spark, folder), folder, sql, ordered=ordered) > 0


def _events(spark, rows):
    return spark.createDataFrame(rows, CRM_EVENTS)


def _clients(spark, ids):
    return spark.createDataFrame([(i, f"S{i}", f"Full {i}", "Miasto", "bor", "Boreckie", "A")
                                  for i in ids], CRM_CLIENTS)


T0 = datetime(2025, 1, 14, 10, 0)
M = datetime(2025, 1, 20)


def test_activity_types_ignore_case_but_not_null(spark):
    # Made-up events: VISIT and visit count, task and a NULL type do not.
    ev = _events(spark, [(1, 1, "VISIT", "a.borlak", "x", "d", T0, M),
                         (2, 1, "visit", "a.borlak", "x", "d", T0, M),
                         (3, 1, "task", "a.borlak", "x", "d", T0, M),
                         (4, 1, None, "a.borlak", "x", "d", T0, M)])
    out = crm.support_kpis(_clients(spark, [1]), ev, ["borlak"], datetime(2025, 1, 13),
                           datetime(2025, 1, 17)).collect()
    assert [(r.event_type_id, r.event_count) for r in out] == [("visit", 2)]


def test_period_end_is_midnight_starting_last_day(spark):
    ev = _events(spark, [(1, 1, "offer", "a.borlak", "x", "d", datetime(2025, 1, 17), M),
                         (2, 1, "offer", "a.borlak", "x", "d", datetime(2025, 1, 17, 9), M)])
    out = crm.support_kpis(_clients(spark, [1]), ev, ["borlak"], datetime(2025, 1, 13),
                           datetime(2025, 1, 17)).collect()
    assert [r.event_count for r in out] == [1]


def test_event_of_unknown_client_is_not_counted_but_reported_as_orphan(spark):
    ev = _events(spark, [(1, 1, "offer", "a.borlak", "x", "d", T0, M),
                         (2, 99, "offer", "a.borlak", "x", "d", T0, M)])
    clients = _clients(spark, [1])
    kpis = crm.support_kpis(clients, ev, ["borlak"], datetime(2025, 1, 13),
                            datetime(2025, 1, 17)).collect()
    assert [r.event_count for r in kpis] == [1]
    assert [r.event_id for r in crm.orphan_events(clients, ev).collect()] == [2]


def test_on_behalf_requires_author_outside_employee_list(spark):
    ev = _events(spark, [(1, 1, "note", "e.ziwent", "a.borlak", "d", T0, M),
                         (2, 1, "note", "e.ziwent,a.borlak", "a.borlak", "d", T0, M),
                         (3, 1, "note", None, "a.borlak", "d", T0, M)])
    out = crm.on_behalf_kpis(_clients(spark, [1]), ev, ["borlak"], datetime(2025, 1, 13),
                             datetime(2025, 1, 17)).collect()
    assert [(r.added_by_employee_id, r.event_count, r.daily) for r in out] == [("a.borlak", 1, 0.2)]


def test_daily_rate_rounds_half_away_from_zero(spark):
    ev = _events(spark, [(i, 1, "offer", "a.borlak", "x", "d", T0, M) for i in range(1, 4)])
    out = crm.support_kpis(_clients(spark, [1]), ev, ["borlak"], datetime(2025, 1, 13),
                           datetime(2025, 1, 17), days=4).collect()
    # 3 / 4 = 0.75 -> 0.8
    assert out[0].daily == 0.8


def test_latest_version_wins_and_copies_collapse(spark):
    ev = _events(spark, [(1, 1, "offer", "a", "x", "old", T0, datetime(2025, 1, 1)),
                         (1, 1, "visit", "a", "x", "new", T0, datetime(2025, 1, 2)),
                         (1, 1, "visit", "a", "x", "new", T0, datetime(2025, 1, 2)),
                         (2, 1, "note", "a", "x", "only", T0, datetime(2025, 1, 1))])
    out = sorted((r.event_id, r.description) for r in crm.current_events(ev).collect())
    assert out == [(1, "new"), (2, "only")]


def test_merge_does_not_depend_on_batches_order_or_replays(spark, sf001):
    events = crm._events(spark, sf001)
    whole = crm.merge_events(None, events)
    a = events.where(F.col("event_id") % 3 == 0)
    b = events.where(F.col("event_id") % 3 != 0)
    step = crm.merge_events(crm.merge_events(crm.merge_events(None, b), a), b)
    assert whole.count() == events.select("event_id").distinct().count()
    assert whole.exceptAll(step).count() == 0 and step.exceptAll(whole).count() == 0


def test_client_load_quarantines_null_and_repeated_ids(spark):
    clients = spark.createDataFrame(
        [(1, "A", "A", "c", "a", "a", "x"), (2, "B", "B", "c", "a", "a", "x"),
         (2, "B2", "B2", "c", "a", "a", "x"), (None, "N", "N", "c", "a", "a", "x")], CRM_CLIENTS)
    valid, quarantine = crm.validate_clients(clients)
    assert [r.client_id for r in valid.collect()] == [1]
    assert sorted(r.reason for r in quarantine.collect()) == [
        "null client_id", "repeated client_id", "repeated client_id"]


def test_leaderboard_ranks_ties_together(spark):
    ev = _events(spark, [(1, 1, "offer", "a.x, b.y", "x", "d", T0, M),
                         (2, 1, "offer", "A.X,a.x", "x", "d", T0, M),
                         (3, 1, "offer", "c.z,", "x", "d", T0, M),
                         (4, 1, "offer", "b.y", "x", "d", T0, M)])
    out = crm.rep_leaderboard(_clients(spark, [1]), ev, datetime(2025, 1, 1),
                              datetime(2025, 3, 31)).collect()
    assert [(r.login, r.event_count, r.rank) for r in out] == [
        ("a.x", 2, 1), ("b.y", 2, 1), ("c.z", 1, 3)]


@pytest.mark.parametrize("folder", table_folders())
def test_distinct_clients_approx_within_error(spark, folder):
    events = crm._events(spark, folder)
    got = {(r.month, r.employees_collection): r.approx_clients
           for r in crm.distinct_clients_approx(events).collect()}
    _, exact = duck_rows(folder, """
        SELECT CAST(date_trunc('month', event_date) AS DATE), lower(employees_collection),
               count(DISTINCT client_id) FROM crm_events GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for month, emp, n in exact:
        approx = got[(month, emp)]
        if n < 10:
            assert approx == n
        else:
            assert abs(approx - n) <= 0.05 * n


def test_upsert_touches_only_batch_ranges_and_is_order_free(spark, sf001, scratch_dir):
    import os
    events = crm._events(spark, sf001)
    parts = events.randomSplit([0.4, 0.3, 0.3], seed=3)
    a, b = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "b")
    for part in parts:
        crm.upsert_current_events(a, part, range_width=1000)
    for part in reversed(parts):
        crm.upsert_current_events(b, part, range_width=1000)
    crm.upsert_current_events(b, parts[0], range_width=1000)
    want = crm.merge_events(None, events)
    for path in (a, b):
        got = crm.read_current_state(spark, path)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_reports_over_a_current_state_table_need_no_version_step(spark, sf001, scratch_dir):
    events, clients = crm._events(spark, sf001), crm._clients(spark, sf001)
    crm.upsert_current_events(scratch_dir, events)
    state = crm.read_current_state(spark, scratch_dir)
    start, end = datetime(2025, 1, 13), datetime(2025, 1, 17)
    pairs = [
        (crm.support_kpis(clients, events, crm.SUPPORT_STAFF, start, end),
         crm.support_kpis(clients, state, crm.SUPPORT_STAFF, start, end, versioned=False)),
        (crm.monthly_activity(clients, events), crm.monthly_activity(clients, state, versioned=False)),
        (crm.orphan_events(clients, events), crm.orphan_events(clients, state, versioned=False)),
    ]
    for a, b in pairs:
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_period_bounds_do_not_depend_on_the_session_time_zone(spark):
    ev = _events(spark, [(1, 1, "offer", "a.borlak", "x", "d", datetime(2025, 1, 13), M),
                         (2, 1, "offer", "a.borlak", "x", "d", datetime(2025, 1, 12, 23), M)])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        out = crm.support_kpis(_clients(spark, [1]), ev, ["borlak"], datetime(2025, 1, 13),
                               datetime(2025, 1, 17)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.event_count for r in out] == [1]


def test_filter_follows_the_newest_version(spark):
    day = datetime(2025, 1, 14)
    row = lambda i, kind, at: (i, 1, kind, "mekora", "x", "d", day, datetime(2025, 1, at))
    clients = spark.createDataFrame([(1, "S", "F", "c", "a", "a", "r")], CRM_CLIENTS)
    # Event 1 stopped being an offer, event 2 became one, event 3 never was.
    events = spark.createDataFrame(
        [row(1, "offer", 1), row(1, "task", 2), row(2, "task", 1), row(2, "offer", 2),
         row(3, "task", 1)], CRM_EVENTS)
    out = crm.employee_events(clients, events, "mekora", datetime(2025, 1, 1), datetime(2025, 2, 1))
    assert [r.event_id for r in out.collect()] == [2]


@pytest.mark.parametrize("folder", table_folders())
def test_client_reach_is_close_to_the_exact_count(spark, folder, scratch_dir):
    _, rows = duck_rows(folder, """
        SELECT DISTINCT CAST(event_date AS DATE), employees_collection, client_id FROM crm_events
        WHERE lower(event_type_id) IN ('offer', 'visit', 'contact', 'note')""")
    last = max(12 * day.year + day.month - 1 for day, _, _ in rows)
    exact, spring = {}, {}
    for day, staff, client in rows:
        first = 12 * day.year + day.month - 1
        for login in {None} | {p.strip(" ").lower() for p in (staff or "").split(",")} - {""}:
            for month in range(first, min(first + 11, last) + 1):
                exact.setdefault((month, login), set()).add(client)
            if datetime(2025, 3, 5).date() <= day <= datetime(2025, 4, 20).date():
                spring.setdefault(login, set()).add(client)
    crm.summarize_reach(crm.read_table(spark, folder, "crm_events"), f"{scratch_dir}/days")
    days = spark.read.parquet(f"{scratch_dir}/days")
    got = {(12 * r.month.year + r.month.month - 1, r.login): r.clients
           for r in crm.rolling_reach(days).collect()}
    part = {r.login: r.clients for r in crm.clients_reached(
        days, datetime(2025, 3, 5).date(), datetime(2025, 4, 20).date()).collect()}
    for found, true in ((got, exact), (part, spring)):
        assert found.keys() == true.keys()
        for key, clients in true.items():
            n = len(clients)
            assert found[key] == n if n < 10 else abs(found[key] - n) <= 0.05 * n
