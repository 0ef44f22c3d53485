"""Daily tender report: winner details from award notices, high values singled out.

The tender-results service mails a daily report with a spreadsheet of tenders. For each
report date the newest report mail is used; its sheet rows are enriched with fields
extracted from the multi-line award notice (winner name, tax id, postal code, region
and city) and with the tender value where it is above one million.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.functions.text import first_match, replace_literals, rest_of_line
from dealerlake.sources.mail import extract_attachments, select_report_messages
from dealerlake.session import job_dir
from dealerlake.sources.tables import read_table, read_written

HIGH_VALUE_THRESHOLD = 1_000_000

# Notice labels unified before extraction: the lower-case spelling of the national id
# label, and the two winner-name labels (direct and proxy award), both mapped to the
# official-name label.
NOTICE_REPLACEMENTS = (
    ("Krajowy numer identyfikacyjny", "Krajowy Numer Identyfikacyjny"),
    ("7.3.1) Nazwa (firma) wykonawcy, któremu udzielono zamówienia:", "Oficjalna nazwa:"),
    ("7.3.1) Nazwa (firma) wykonawcy, któremu udzielono zamówienie (dotyczy pełnomocnika, "
     "o którym mowa w art. 58 ust. 2 ustawy):", "Oficjalna nazwa:"),
)
TAX_ID_LABEL = "Krajowy Numer Identyfikacyjny: "
REGION_LABEL = "Województwo: "
CITY_LABEL = "Miejscowość: "
NAME_LABEL = "Oficjalna nazwa:"
# Tax ids: 3-3-2-2 digits with any separator (kept as written) or a digit run, whichever starts
# first; the group if both start together.
TAX_ID_PATTERN = r"(?s)\d{3}.\d{3}.\d{2}.\d{2}|\d+"
POSTAL_CODE_PATTERN = r"\d{2}-\d{3}"

# Columns read from the tender sheet: its header labels (on the ninth row) and our names.
SHEET_HEADER_ROW = 8
SHEET_COLUMNS = (("Data dodania", "added_on"), ("Przedmiot", "subject"),
                 ("Organizator", "organizer"), ("Wartość przetargu", "value"), ("Wynik", "result"))

REPORT_COLUMNS = ["report_date", "message_id", "sheet_row", "subject", "organizer",
                  "high_value", "tax_id", "postal_code", "winner_region", "winner_city",
                  "winner_name", "result"]


def above(c: str, threshold: float):
    """The value when it is strictly above ``threshold`` (NaN is not), else NULL."""
    v = F.col(c)
    return F.when(~F.isnan(v) & (v > F.lit(threshold)), v)


def notice_fields(rows: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Add the extracted winner fields and the masked high value to tender sheet rows.

    All of it is column expressions in one projection: no shuffle, whole-stage codegen.
    """
    unified = replace_literals("result", NOTICE_REPLACEMENTS)
    tax_line = rest_of_line(F.col("_unified"), TAX_ID_LABEL)
    return (rows.withColumn("_unified", unified)
            .withColumn("high_value", above("value", threshold))
            .withColumn("tax_id", first_match(tax_line, TAX_ID_PATTERN))
            .withColumn("postal_code", first_match("result", POSTAL_CODE_PATTERN))
            .withColumn("winner_region", rest_of_line(F.col("_unified"), REGION_LABEL))
            .withColumn("winner_city", rest_of_line(F.col("_unified"), CITY_LABEL))
            .withColumn("winner_name",
                        F.regexp_replace(rest_of_line(F.col("_unified"), NAME_LABEL), "^ +", ""))
            .withColumn("result", F.col("_unified")).drop("_unified"))


def tender_report(messages: DataFrame, sheet_rows: DataFrame,
                  threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Report rows of every report date, from the chosen mail of each date.

    Adaptive execution broadcasts the chosen messages or splits those that hold most rows.
    """
    chosen = select_report_messages(messages).select("report_date",
                                                     F.col("id").alias("message_id"))
    rows = sheet_rows.join(chosen, "message_id", "inner")
    return notice_fields(rows, threshold).select(*REPORT_COLUMNS)


def high_value_report(report: DataFrame) -> DataFrame:
    """Report rows of tenders worth strictly more than the threshold."""
    return report.where(F.col("high_value").isNotNull())


def winners_by_region(report: DataFrame) -> DataFrame:
    """High-value wins per (trimmed, lower-cased) winner region."""
    hv = high_value_report(report)
    return hv.groupBy(F.lower(F.trim("winner_region")).alias("winner_region")).agg(
        F.count(F.lit(1)).alias("wins"), F.count_distinct("tax_id").alias("distinct_winners"),
        F.sum("high_value").alias("total_value"), F.max("high_value").alias("max_value"))


def organizer_summary(report: DataFrame) -> DataFrame:
    """High-value tenders per organiser and report year: count, distinct winners (by tax
    id), total and largest value."""
    hv = high_value_report(report)
    return hv.groupBy("organizer", F.year("report_date").alias("year")).agg(
        F.count(F.lit(1)).alias("tenders"), F.count_distinct("tax_id").alias("distinct_winners"),
        F.sum("high_value").alias("total_value"), F.max("high_value").alias("max_value"))


def value_quantiles(sheet_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Row count and approximate 50/90/99th percentiles of tender value per year added.

    ``accuracy`` bounds the rank error of each quantile to rows / accuracy.
    """
    added = F.col("added_on")
    year = F.year(F.when(added.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                         F.try_to_date(added, "yyyy-MM-dd")))
    rows = sheet_rows.where(F.col("value").isNotNull() & ~F.isnan("value")).withColumn(
        "year", year).where(F.col("year").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy(F.col("year").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("year", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def write_daily_reports(report: DataFrame, path: str) -> None:
    """One report per report date; rewriting a date replaces only that date.

    Range partitioning on (date, message, row) spreads a date with many rows over several
    tasks, each writing a sorted part of that date's report.
    """
    (report.orderBy("report_date", "message_id", "sheet_row")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_date").parquet(path))


# ---------------------------------------------------------------- jobs over a folder

def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tender_messages")


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tender_rows")


def message_select_job(spark: SparkSession, folder: str) -> DataFrame:
    return select_report_messages(_messages(spark, folder))


def attachments_job(spark: SparkSession, folder: str) -> DataFrame:
    return extract_attachments(_messages(spark, folder))


def _report(spark: SparkSession, folder: str) -> DataFrame:
    return tender_report(_messages(spark, folder), _rows(spark, folder))


def report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write one report for each date, and return what was written."""
    report, path = _report(spark, folder), job_dir(spark, "tender-reports")
    write_daily_reports(report, path)
    return read_written(report, path)


def high_value_job(spark: SparkSession, folder: str) -> DataFrame:
    return high_value_report(_report(spark, folder))


def winners_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    return winners_by_region(_report(spark, folder))


def organizer_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return organizer_summary(_report(spark, folder))


def value_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return value_quantiles(_rows(spark, folder))


# ---------------------------------------------------------------- the same reports in SQL
# The same reports in plain SQL (DuckDB dialect), used by the tests.

TENDER_MESSAGE_SELECT_SQL = r"""
WITH m AS (
  SELECT *, try_cast(regexp_extract(subject, 'Raport dzienny z dnia (\d{4}-\d{2}-\d{2}) - profil Wyniki przetargów', 1)
                     AS DATE) AS report_date
  FROM tender_messages
  WHERE regexp_matches(subject, 'Raport dzienny z dnia \d{4}-\d{2}-\d{2} - profil Wyniki przetargów')),
r AS (SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY received_at DESC, id ASC) AS pos
      FROM m WHERE report_date IS NOT NULL)
SELECT report_date, id, subject, received_at FROM r WHERE pos = 1
"""

TENDER_ATTACHMENTS_SQL = """
WITH p AS (SELECT id, unnest(parts) AS part, unnest(range(len(parts))) AS part_index FROM tender_messages)
SELECT id, CAST(part_index AS INTEGER) AS part_index, part.filename AS filename, part.mime_type AS mime_type,
       from_base64(rpad(translate(part.data, '-_', '+/'),
                        CAST(ceil(length(part.data) / 4) * 4 AS INTEGER), '=')) AS content,
       CAST(octet_length(from_base64(rpad(translate(part.data, '-_', '+/'),
                        CAST(ceil(length(part.data) / 4) * 4 AS INTEGER), '='))) AS BIGINT) AS size
FROM p WHERE part.filename IS NOT NULL AND part.filename <> ''
  AND contains(part.mime_type, 'application/vnd.ms-excel')
"""

_UNIFIED_SQL = """replace(replace(replace(result, 'Krajowy numer identyfikacyjny', 'Krajowy Numer Identyfikacyjny'),
  '7.3.1) Nazwa (firma) wykonawcy, któremu udzielono zamówienia:', 'Oficjalna nazwa:'),
  '7.3.1) Nazwa (firma) wykonawcy, któremu udzielono zamówienie (dotyczy pełnomocnika, o którym mowa w art. 58 ust. 2 ustawy):',
  'Oficjalna nazwa:')"""


def _line_sql(label: str) -> str:
    return (f"CASE WHEN contains(u, '{label}') THEN regexp_replace(split_part("
            f"substr(u, strpos(u, '{label}') + length('{label}')), chr(10), 1), '\\r$', '') END")


TENDER_REPORT_SQL = f"""
WITH sel AS ({TENDER_MESSAGE_SELECT_SQL}),
r AS (SELECT s.report_date, t.*, {_UNIFIED_SQL} AS u FROM tender_rows t JOIN sel s ON t.message_id = s.id),
f AS (SELECT *, {_line_sql(TAX_ID_LABEL)} AS tax_line FROM r)
SELECT report_date, message_id, sheet_row, subject, organizer,
       CASE WHEN value > 1000000 THEN value END AS high_value,
       nullif(regexp_extract(tax_line, '\\d{{3}}[\\s\\S]\\d{{3}}[\\s\\S]\\d{{2}}[\\s\\S]\\d{{2}}|\\d+'), '') AS tax_id,
       nullif(regexp_extract(result, '\\d{{2}}-\\d{{3}}'), '') AS postal_code,
       {_line_sql(REGION_LABEL)} AS winner_region,
       {_line_sql(CITY_LABEL)} AS winner_city,
       ltrim({_line_sql(NAME_LABEL)}, ' ') AS winner_name,
       u AS result
FROM f
"""

TENDER_REPORT_HIGH_VALUE_SQL = f"SELECT * FROM ({TENDER_REPORT_SQL}) WHERE high_value IS NOT NULL"

TENDER_WINNERS_BY_REGION_SQL = f"""
SELECT lower(trim(winner_region)) AS winner_region, count(*) AS wins, count(DISTINCT tax_id) AS distinct_winners,
       sum(high_value) AS total_value, max(high_value) AS max_value
FROM ({TENDER_REPORT_HIGH_VALUE_SQL}) GROUP BY 1
"""

TENDER_ORGANIZER_SUMMARY_SQL = f"""
SELECT organizer, CAST(year(report_date) AS INTEGER) AS year, count(*) AS tenders,
       count(DISTINCT tax_id) AS distinct_winners, sum(high_value) AS total_value, max(high_value) AS max_value
FROM ({TENDER_REPORT_HIGH_VALUE_SQL}) GROUP BY 1, 2
"""
