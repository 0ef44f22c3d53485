import pytest
from pyspark.sql import functions as F

from dealerlake.plans import market as m
from dealerlake.sources.tables import MARKET_CELLS, MARKET_FILES, SECTION_FIXES
from tests.conftest import table_folders
from tests.oracle import assert_same, duck_rows

REPORTS = [
    (m.catalog_job, m.MARKET_FILE_CATALOG_SQL),
    (m.month_sheet_job, m.MONTH_SHEET_CHOICE_SQL),
    (m.brand_row_job, m.BRAND_ROW_LOCATION_SQL),
    (m.history_job, m.MARKET_HISTORY_SQL),
    (m.ingest_status_job, m.MARKET_INGEST_STATUS_SQL),
    (m.clean_job, m.CLEAN_MARKET_SQL),
    (m.quantity_fill_job, m.QUANTITY_MODE_FILL_SQL),
    (m.monthly_section_average_job, m.MONTHLY_SECTION_AVERAGE_SQL),
    (m.top_section_job, m.TOP_SECTION_PER_MONTH_SQL),
    (m.mean_of_top_job, m.MEAN_OF_TOP_SECTIONS_SQL),
    (m.yearly_trend_job, m.YEARLY_TREND_SQL),
    (m.seasonality_job, m.SEASONALITY_SQL),
    (m.month_series_job, m.MARKET_MONTH_SERIES_SQL),
    (m.year_dimension_job, m.YEAR_DIMENSION_SQL),
    (m.region_dimension_job, m.REGION_DIMENSION_SQL),
    (m.type_section_dimension_job, m.TYPE_SECTION_DIMENSION_SQL),
    (m.section_audit_job, m.SECTION_LABEL_AUDIT_SQL),
    (m.null_mask_job, m.MARKET_NULL_MASK_SQL),
    (m.brand_share_job, m.MARKET_BRAND_SHARE_SQL),
    (m.profile_job, m.MARKET_PROFILE_SQL),
    (m.null_ratio_job, m.MARKET_NULL_RATIO_SQL),
    (m.describe_job, m.MARKET_DESCRIBE_SQL),
]


@pytest.mark.parametrize("folder", table_folders())
@pytest.mark.parametrize("job,sql", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_report_matches_sql(spark, folder, job, sql):
    assert assert_same(job(spark, folder), folder, sql) > 0


def _files(spark, names):
    return spark.createDataFrame([(f"file:/r/s/{n}", None, 1) for n in names], MARKET_FILES)


def test_file_names_give_year_and_month(spark):
    names = ["Rynek maszyn budowlanych 2018 - Maj 2019.xlsx", "Maj 2019.xlsx",
             "raport 2020-13.xlsx", "zestawienie 08.2016 v2.xlsx", "zestawienie 08.2016 v1.xlsx",
             "~$raport_2023-09.xlsx", "notes.pdf"]
    got = {r.file_name: (r.year, r.month, r.chosen)
           for r in m.file_catalog(_files(spark, names)).collect()}
    assert got["Rynek maszyn budowlanych 2018 - Maj 2019.xlsx"] == ("2019", "05", True)
    assert got["Maj 2019.xlsx"] == ("2019", None, False)
    assert got["raport 2020-13.xlsx"] == ("2020", "13", False)
    assert got["zestawienie 08.2016 v1.xlsx"] == ("2016", "08", True)
    assert got["zestawienie 08.2016 v2.xlsx"] == ("2016", "08", False)
    assert "notes.pdf" not in got


def _sheet(path, idx, name, blocks_with_marker=(0, 8, 16, 26, 46)):
    """Cells of a made-up month sheet with every block filled."""
    cells = []
    for anchor, cols in m.BLOCKS:
        cells.append((path, name, idx, 0, anchor, f"TYP {anchor}"))
        for c in cols:
            cells.append((path, name, idx, 2, c, f"S{c}"))
            for r in range(3, 19):
                cells.append((path, name, idx, r, c, str(r)))
        if anchor in blocks_with_marker:
            cells.append((path, name, idx, 20, anchor, " w tym  KorMat "))
            for c in cols:
                cells.append((path, name, idx, 20, c, "1"))
    for r in range(3, 19):
        cells.append((path, name, idx, r, 0, f"REGION {r}"))
    return cells


def test_sheet_choice_and_blocks_after_a_missing_marker(spark):
    path = "file:/r/s/raport_2021-06.xlsx"
    cells = ([(path, "Spis", 0, 0, 0, "x")] + _sheet(path, 1, "sell-in-06")
             + _sheet(path, 2, "06"))
    df = spark.createDataFrame(cells, MARKET_CELLS)
    catalog = m.file_catalog(_files(spark, ["raport_2021-06.xlsx"]))
    assert [r.sheet for r in m.month_sheets(catalog, df).collect()] == ["sell-in-06"]
    assert m.market_history(catalog, df).count() == 480
    partial = spark.createDataFrame(_sheet(path, 1, "06", blocks_with_marker=(0, 8, 26, 46)),
                                    MARKET_CELLS)
    assert m.market_history(catalog, partial).count() == 160


def test_the_cells_are_scanned_once(spark, sf001, capsys):
    m.market_history(m.catalog_job(spark, sf001), m._cells(spark, sf001)).explain("formatted")
    assert capsys.readouterr().out.count("market_cells.parquet") == 1


def test_used_and_dropped_blocks_make_five_per_loaded_file(spark, sf001):
    used = (m.history_job(spark, sf001).where("row = 3 AND col IN (1, 9, 17, 27, 47)").count())
    loaded = m.ingest_status_job(spark, sf001).where("status = 'ok'").count()
    assert used + m.dropped_blocks_job(spark, sf001).count() == 5 * loaded


def test_blocks_without_a_brand_row_are_reported(spark, scratch_dir):
    name = "raport_2021-06.xlsx"
    files, path = _files(spark, [name]), f"file:/r/s/{name}"
    cells = spark.createDataFrame(
        [c for c in _sheet(path, 1, "06", blocks_with_marker=(0, 8, 26)) if c[3:5] != (0, 26)]
        + [(path, "06", 1, 19, 17, "1000")], MARKET_CELLS)
    files.write.parquet(f"{scratch_dir}/market_files.parquet")
    cells.coalesce(1).write.parquet(f"{scratch_dir}/market_cells.parquet")
    got = m.dropped_blocks_job(spark, scratch_dir)
    column = float(sum(range(3, 19)))
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        (16, 2021, 6, "TYP 16", True, 7 * column), (26, 2021, 6, None, False, 7 * column),
        (46, 2021, 6, "TYP 46", True, 6 * column)]


@pytest.mark.parametrize("folder", table_folders())
def test_dropped_blocks_match_sql(spark, folder):
    assert_same(m.dropped_blocks_job(spark, folder), folder, m.MARKET_DROPPED_BLOCKS_SQL)


def test_a_duplicate_is_compared_with_the_loaded_workbook(spark):
    names = ["raport 2021-06 v1.xlsx", "raport 2021-06 v2.xlsx", "raport 2021-07 a.xlsx",
             "raport 2021-07 b.xlsx"]
    first, second, empty, full = [f"file:/r/s/{n}" for n in names]
    changed = [(*c[:5], "x") if c[3:5] == (3, 1) else (*c[:5], "100") if c[3:5] == (4, 1) else c
               for c in _sheet(second, 0, "06", blocks_with_marker=(0, 8))]
    cells = spark.createDataFrame(_sheet(first, 0, "06") + changed + _sheet(full, 0, "07"),
                                  MARKET_CELLS)
    got = {r.path: tuple(r)[1:] for r in
           m.duplicate_check(m.file_catalog(_files(spark, names)), cells).collect()}
    column = sum(range(3, 19))
    assert got == {second: (first, 160, 480, 2, 10.0 * column - 3 - 4 + 100, 30.0 * column),
                   full: (empty, 480, 0, 0, 30.0 * column, 0.0)}


def test_clean_fills_corrects_and_renames(spark):
    history = spark.createDataFrame(
        [("p", 3, 1, 2016, 1, "R", "ŁADOWARKI KOŁOWE  (>15KM)", "2 < 25 KM", "3", None),
         ("p", 4, 1, 2016, 1, "R", "T", "A", "3", "x"),
         ("p", 5, 1, 2016, 1, "R", "T", "A", "1", " 2.0"),
         ("p", 6, 1, 2016, 1, "R", "T", "A", "1", None),
         ("p", 7, 1, 2016, 1, "R", "T", "A", "x", None),
         ("p", 8, 1, 2016, 1, "R", "T", "A", None, None)],
        "path string, row int, col int, year int, month int, region string, type string, "
        "section string, quantity_text string, brand_text string")
    fixes = spark.createDataFrame([("ŁADOWARKI KOŁOWE  (>15KM)", "2 < 25 KM", "200 < 250 KM")],
                                  SECTION_FIXES)
    out = {r.row: r for r in m.clean_market(history, fixes).collect()}
    assert (out[3].type, out[3].section) == ("ŁADOWARKI KOŁOWE  (>150KM)", "200 < 250 KM")
    assert [out[r].quantity for r in (7, 8)] == [1.0, 1.0]
    assert (out[4].brand_quantity, out[4].brand_label) == (None, "Other")
    assert (out[5].brand_quantity, out[5].brand_label) == (2.0, "2.0")


@pytest.mark.parametrize("folder", table_folders())
def test_corrections_are_idempotent(spark, folder):
    clean = m.clean_job(spark, folder)
    fixes = m.section_corrections(m.read_table(spark, folder, "section_fixes"))
    again = clean.join(fixes.withColumnRenamed("old_section", "section"), ["type", "section"],
                       "left").withColumn("section", F.coalesce("new_section", "section"))
    assert again.select(*clean.columns).exceptAll(clean).count() == 0


def test_describe_matches_pandas(spark, sf001):
    clean = m.clean_job(spark, sf001)
    got = {r.column_name: r for r in m.describe_numeric(clean, ["quantity", "year"]).collect()}
    pdf = clean.select("quantity", "year").toPandas().astype(float)
    for c in ("quantity", "year"):
        d = pdf[c].describe()
        r = got[c]
        for ours, theirs in ((r["count"], d["count"]), (r.mean, d["mean"]), (r.std, d["std"]),
                             (r.min, d["min"]), (r.p25, d["25%"]), (r.p50, d["50%"]),
                             (r.p75, d["75%"]), (r.max, d["max"])):
            assert abs(ours - theirs) < 1e-9


def test_profile_and_null_ratio(spark, sf001):
    history = m.history_job(spark, sf001)
    prof = m.profile_columns(history).collect()
    assert [r.column_name for r in prof] == m.HISTORY_COLUMNS
    assert prof[1].data_type == "int" and prof[0].rows == history.count()
    ratios = {(r.stage, r.column_name): r.null_fraction for r in
              m.null_ratios(history, m.clean_job(spark, sf001)).collect()}
    n = history.count()
    assert abs(ratios[("raw", "brand_text")] - history.where("brand_text IS NULL").count() / n) < 1e-12


@pytest.mark.parametrize("folder", table_folders())
def test_quantity_quantiles_rank_error(spark, folder):
    got = {r.type: r for r in m.quantity_quantiles_job(spark, folder).collect()}
    _, rows = duck_rows(folder, f"SELECT type, quantity FROM ({m.CLEAN_MARKET_SQL}) WHERE type IS NOT NULL")
    groups = {}
    for typ, q in rows:
        groups.setdefault(typ, []).append(q)
    for typ, values in groups.items():
        values = sorted(v for v in values if v is not None)
        n = len(values)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            v = getattr(got[typ], name)
            lo, hi = sum(x < v for x in values), sum(x <= v for x in values)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_clean_table_rewrite_replaces_only_its_months(spark, sf001, scratch_dir):
    clean = m.clean_facts(spark, sf001)
    m.write_clean(clean, scratch_dir)
    first = clean.select("year", "month").distinct().orderBy("year", "month").first()
    one_month = clean.where((F.col("year") == first.year) & (F.col("month") == first.month))
    m.write_clean(one_month.limit(5), scratch_dir)
    back = spark.read.parquet(scratch_dir)
    assert back.count() == clean.count() - one_month.count() + 5


def test_a_stale_year_after_a_series_name_is_dropped(spark):
    names = {"Rynek maszyn budowlanych 2018 - 2019-03.xlsx": ("2019", "03"),
             "Analiza rynku maszyn budowlanych 2018 - 2019-05.xlsx": ("2019", "05"),
             "Analiza rynku maszyn budowlanych 2018-05.xlsx": ("2018", "05")}
    files = spark.createDataFrame([(f"/reports/{name}",) for name in names], "path string")
    got = {r.file_name: (r.year, r.month) for r in m.file_catalog(files).collect()}
    assert got == names
