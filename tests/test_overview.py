import pytest

from dealerlake.plans import crm, overview
from tests.conftest import table_folders
from tests.oracle import assert_same, duck_rows

REPORTS = [
    (overview.region_sales_effort_job, overview.REGION_SALES_EFFORT_SQL),
    (overview.tender_winner_leads_job, overview.TENDER_WINNER_LEADS_SQL),
    (crm.staff_idle_days_job, crm.STAFF_IDLE_DAYS_SQL),
    (crm.staff_scorecard_job, crm.STAFF_SCORECARD_SQL),
]


@pytest.mark.parametrize("folder", table_folders())
@pytest.mark.parametrize("job,sql", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_report_matches_sql(spark, folder, job, sql):
    assert assert_same(job(spark, folder), folder, sql) > 0


def test_names_are_compared_without_case_and_extra_blanks(spark):
    rows = spark.createDataFrame([(" Żuraw \t Sp.  z o.o. ",), ("",), (None,)], "name string")
    got = [r[0] for r in rows.select(overview.plain_name("name")).collect()]
    assert got == ["żuraw sp. z o.o.", "", None]


def test_idle_and_active_days_add_up_to_the_calendar(spark, sf001):
    idle = crm.staff_idle_days_job(spark, sf001)
    assert not idle.groupBy("login").count().where("count > 124").count()
    _, busy = duck_rows(sf001, f"""
        WITH {crm._STAFF_ACTIVITY_SQL}, i AS ({crm.STAFF_IDLE_DAYS_SQL})
        SELECT login, count(DISTINCT day) FILTER (WHERE day BETWEEN '2025-01-01' AND '2025-06-30'
               AND isodow(day) <= 5 AND day NOT IN ({', '.join(f"DATE '{d}'" for d in crm.HOLIDAYS_2025)}))
        FROM l GROUP BY login""")
    free = {r.login: r["count"] for r in idle.groupBy("login").count().collect()}
    assert busy and all(n + free.get(login, 0) == 124 for login, n in busy)
