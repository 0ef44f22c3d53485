import pytest
from pyspark.sql import functions as F

from dealerlake.plans import tenders as t
from dealerlake.sources.mail import container_format, extract_attachments
from dealerlake.sources.tables import TENDER_ROWS
from tests.conftest import table_folders
from tests.oracle import assert_same, duck_rows

REPORTS = [
    (t.message_select_job, t.TENDER_MESSAGE_SELECT_SQL),
    (t.attachments_job, t.TENDER_ATTACHMENTS_SQL),
    (t.report_job, t.TENDER_REPORT_SQL),
    (t.high_value_job, t.TENDER_REPORT_HIGH_VALUE_SQL),
    (t.winners_by_region_job, t.TENDER_WINNERS_BY_REGION_SQL),
    (t.organizer_summary_job, t.TENDER_ORGANIZER_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", table_folders())
@pytest.mark.parametrize("job,sql", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_report_matches_sql(spark, folder, job, sql):
    assert assert_same(job(spark, folder), folder, sql) > 0


def _rows(spark, results, values=None):
    values = values or [2_000_000.0] * len(results)
    return spark.createDataFrame([("m", i, "2024-01-01", "s", "o", v, r)
                                  for i, (r, v) in enumerate(zip(results, values))], TENDER_ROWS)


def test_notice_fields(spark):
    # Made-up award notices.
    notice = ("Zamawiający: Gmina\r\n7.3.1) Nazwa (firma) wykonawcy, któremu udzielono zamówienia: "
              "Firma \"Alfa\" Sp. z o.o.\r\nKrajowy numer identyfikacyjny: 123-456-78-90\r\n"
              "Kod pocztowy: 00-950\r\nMiejscowość: Wola\r\nWojewództwo: boreckie")
    proxy = ("7.3.1) Nazwa (firma) wykonawcy, któremu udzielono zamówienie (dotyczy pełnomocnika, "
             "o którym mowa w art. 58 ust. 2 ustawy): Beta S.A.\nKrajowy Numer Identyfikacyjny: "
             "123-45-67-890\nMiejscowość: \nx")
    out = t.notice_fields(_rows(spark, [notice, proxy, None], [1_000_000.0, 1_000_000.01, None]))
    a, b, c = out.orderBy("sheet_row").collect()
    assert (a.tax_id, a.postal_code, a.winner_city, a.winner_region, a.winner_name) == (
        "123-456-78-90", "23-456", "Wola", "boreckie", 'Firma "Alfa" Sp. z o.o.')
    assert a.high_value is None and b.high_value == 1_000_000.01
    assert (b.tax_id, b.postal_code, b.winner_city, b.winner_name, b.winner_region) == (
        "123", "67-890", "", "Beta S.A.", None)
    assert "Oficjalna nazwa:" in a.result and "Krajowy Numer Identyfikacyjny" in a.result
    assert (c.tax_id, c.winner_name, c.result) == (None, None, None)


def test_attachments_keep_position_and_decode_without_padding(spark):
    msgs = spark.createDataFrame(
        [("a", "s", None, [("", "text/plain", "eA"), ("r.xls", "application/vnd.ms-excel", "0M8R4KGxGuE"),
                           (None, "application/vnd.ms-excel", "eA"), ("f.pdf", "application/pdf", "eA"),
                           ("q.xls", "application/vnd.ms-excel; name=q", "UEsDBA")]),
         ("b", "s", None, [])],
        "id string, subject string, received_at timestamp_ntz, "
        "parts array<struct<filename:string,mime_type:string,data:string>>")
    out = extract_attachments(msgs).withColumn("fmt", container_format(F.col("content")))
    assert [(r.part_index, r.size, r.fmt) for r in out.orderBy("part_index").collect()] == [
        (1, 8, "xls"), (4, 4, "xlsx")]


@pytest.mark.parametrize("folder", table_folders())
def test_value_quantiles_rank_error_within_one_percent(spark, folder):
    got = {r.year: r for r in t.value_quantiles_job(spark, folder).collect()}
    _, rows = duck_rows(folder, """
        SELECT year(try_cast(added_on AS DATE)) AS y, value FROM tender_rows
        WHERE value IS NOT NULL AND NOT isnan(value) AND try_cast(added_on AS DATE) IS NOT NULL""")
    by_year = {}
    for y, v in rows:
        by_year.setdefault(y, []).append(v)
    assert set(by_year) == set(got)
    for y, values in by_year.items():
        values.sort()
        n = len(values)
        assert got[y].rows == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[y], name)
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_daily_reports_are_written_per_date(spark, sf001, scratch_dir):
    report = t.report_job(spark, sf001)
    t.write_daily_reports(report, scratch_dir)
    back = spark.read.parquet(scratch_dir)
    dates = {r.report_date for r in report.select("report_date").distinct().collect()}
    assert back.count() == report.count()
    assert {r.report_date for r in back.select("report_date").distinct().collect()} == dates


def test_tax_id_is_what_starts_first_on_its_line(spark):
    label = "Krajowy Numer Identyfikacyjny: "
    cases = {"NIP 5 123-456-78-90": "5", "PL 123-456-78-90 5": "123-456-78-90",
             "1234567890": "1234567890", "123 456 78 9": "123", "brak": None}
    rows = spark.createDataFrame([(text, label + text, 1.0) for text in cases],
                                 "case string, result string, value double")
    got = {r.case: r.tax_id for r in t.notice_fields(rows).collect()}
    assert got == cases
