"""Market history: monthly registration workbooks turned into a clean fact table.

A market-report folder holds one workbook per month, named inconsistently (Polish month
names, ``YYYY-MM``, ``MM.YYYY``, stale prefixes, version suffixes, lock files). Each
workbook's month sheet lays out five machine-type blocks side by side: a type label on
row 0, size-class labels on row 2, sixteen region rows (3-18) of registrations, and,
further down the anchor column, a row with the tracked brand's counts.

The pipeline, all of it joins and aggregates over the long cell table:

1. ``file_catalog``     year and month from each file name; one file per folder and month.
2. ``month_sheets``     the sheet of each chosen workbook that holds its month.
3. ``sheet_contents``   the labels, region rows and brand rows of that sheet.
4. ``market_history``   blocks unpivoted to one row per region, type and size class.
5. ``ingest_status``    why each file was or was not loaded.
6. ``clean_market``     numbers parsed and gaps filled, size classes corrected.

Analyses (trends, seasonality, top size classes), star-schema dimensions and profiles of
the fact table build on the clean table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.functions.numeric import parse_decimal_text
from dealerlake.operators.materialize import materialize
from dealerlake.operators.ranking import top_per_group
from dealerlake.operators.relational import distinct_values_by
from dealerlake.session import job_dir
from dealerlake.sources.releases import new_folder, publish, published
from dealerlake.sources.tables import read_table, read_written

# Polish month names in calendar order, as written in lower-case file names...
MONTH_NAMES = ("styczeń", "luty", "marzec", "kwiecień", "maj", "czerwiec", "lipiec",
               "sierpień", "wrzesień", "październik", "listopad", "grudzień")
# ...and capitalised, as written in sheet names.
MONTH_NAMES_CAPITALISED = ("Styczeń", "Luty", "Marzec", "Kwiecień", "Maj", "Czerwiec",
                           "Lipiec", "Sierpień", "Wrzesień", "Październik", "Listopad",
                           "Grudzień")

# A stale year after the names of two report series, dropped before the period is read.
STALE_YEAR = r"^(rynek-maszyn-budowlanych-|analiza-rynku-maszyn-budowlanych-)2018---"

# Month-sheet layout: each block's anchor column and its value columns, left to right.
BLOCKS = ((0, tuple(range(1, 6))), (8, tuple(range(9, 14))), (16, tuple(range(17, 24))),
          (26, tuple(range(27, 34))), (46, tuple(range(47, 53))))
TYPE_ROW = 0
SECTION_ROW = 2
FIRST_REGION_ROW, LAST_REGION_ROW = 3, 18
REGION_COL = 0
# The tracked brand, searched in the anchor columns ignoring case and white space.
BRAND_MARKER = "kormat"

# The loader type label misspelt by older workbooks, and its correct form.
TYPE_RENAMES = (("ŁADOWARKI KOŁOWE  (>15KM)", "ŁADOWARKI KOŁOWE  (>150KM)"),)
MISSING_BRAND_LABEL = "Other"

HISTORY_COLUMNS = ["path", "row", "col", "year", "month", "region", "type", "section",
                   "quantity_text", "brand_text"]
CLEAN_COLUMNS = ["path", "row", "col", "year", "month", "region", "type", "section",
                 "quantity", "brand_quantity", "brand_label"]


# ---------------------------------------------------------------- 1. file catalog

def normalized_name(file_name: Column) -> Column:
    """File name reduced to digits, ``-`` and ``.`` after mapping month names to numbers."""
    n = F.lower(file_name)
    mapped = None
    for i, name in enumerate(MONTH_NAMES, 1):
        branch = F.replace(n, F.lit(name), F.lit(f"{i:02d}"))
        cond = n.contains(name)
        mapped = F.when(cond, branch) if mapped is None else mapped.when(cond, branch)
    n = mapped.otherwise(n)
    n = F.replace(n, F.lit(" "), F.lit("-"))
    n = F.regexp_replace(n, STALE_YEAR, "$1")
    return F.regexp_replace(n, r"[^0-9.\-]", "")


def file_catalog(files: DataFrame) -> DataFrame:
    """Workbooks of the market folders with the period read from their names.

    ``year`` is the first four consecutive digits of the normalised name and ``month``
    the first two digits with a non-digit on each side. ``chosen`` marks one file per
    folder, year and month (01-12): the smallest path.
    """
    xlsx = files.where(F.col("path").endswith(".xlsx"))
    out = xlsx.select(
        "path",
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"),
        F.substring_index("path", "/", -1).alias("file_name"))
    n = normalized_name(F.col("file_name"))
    out = out.withColumn("_n", n).select(
        "path", "folder", "file_name",
        F.nullif(F.regexp_extract("_n", r"(\d{4})", 1), F.lit("")).alias("year"),
        F.nullif(F.regexp_extract("_n", r"\D(\d{2})\D", 1), F.lit("")).alias("month"))
    out = out.withColumn("canonical_name", F.when(
        F.col("year").isNotNull() & F.col("month").isNotNull(),
        F.concat(F.lit("analiza_mb_"), "year", F.lit("_"), "month", F.lit(".xlsx"))))
    valid = F.col("year").isNotNull() & F.col("month").between("01", "12")
    # A folder-month holds a few file versions (metadata rows), so ranking them in one
    # window is cheap; a sort spills should a folder ever hold very many.
    w = Window.partitionBy("folder", "year", "month").orderBy("path")
    first = F.row_number().over(w) == 1
    return out.withColumn("chosen", F.coalesce(valid & first, F.lit(False)))


def split_canonical_name(name: Column) -> tuple[Column, Column]:
    """Year and month (as integers) from a canonical ``analiza_mb_<year>_<month>.xlsx`` name."""
    stem = F.regexp_replace(name, r"\.xlsx$", "")
    parts = F.split(stem, "_")
    return (F.try_element_at(parts, F.lit(3)).try_cast("int"),
            F.try_element_at(parts, F.lit(4)).try_cast("int"))


# ---------------------------------------------------------------- 2. month sheets

def _holds_month(sheet: str, month: str) -> Column:
    """Whether a sheet name contains the two-digit month or its capitalised Polish name.

    Case counts, and a sheet named ``2012`` matches both 01 and 12.
    """
    name = F.try_element_at(F.array(*[F.lit(m) for m in MONTH_NAMES_CAPITALISED]),
                            F.col(month).try_cast("int"))
    return F.col(sheet).contains(F.col(month)) | F.col(sheet).contains(name)


def month_sheets(catalog: DataFrame, cells: DataFrame) -> DataFrame:
    """Per chosen workbook, the first sheet whose name holds its month."""
    chosen = catalog.where("chosen").select("path", "month")
    sheets = (cells.join(chosen, "path").where(_holds_month("sheet", "month"))
              .select("path", "sheet", "sheet_idx").distinct())
    return top_per_group(sheets, ["path"], [F.col("sheet_idx")])


# ---------------------------------------------------------------- 3. sheet contents

ANCHORS = tuple(a for a, _ in BLOCKS)
# The columns that matter, left to right; a sheet row is kept as an array of their values.
SHEET_COLS = tuple(sorted(ANCHORS + tuple(c for _, cs in BLOCKS for c in cs)))


def sheet_contents(catalog: DataFrame, cells: DataFrame,
                   marker: str = BRAND_MARKER) -> DataFrame:
    """The month sheet of each chosen workbook as one row of fixed size, from one scan.

    The cells are first gathered into sheet rows, then the sheet rows into a sheet:
    ``top`` has the values of the rows up to the last region row, by row number, and
    ``brands`` has, per block, number and values of the first row whose anchor cell holds the
    brand marker, ignoring case and white space (NULL if none does). Both are of bounded size,
    so however long a sheet is, it never sits in one place.
    """
    chosen = catalog.where("chosen").select(
        "path", F.col("year").cast("int").alias("year"), "month")
    keys = ["path", "year", "month", "sheet_idx", "sheet"]
    values = [F.max(F.when(F.col("col") == c, F.col("value"))) for c in SHEET_COLS]
    lines = (cells.join(chosen, "path").where(_holds_month("sheet", "month"))
             .groupBy(*keys, "row").agg(F.array(*values).alias("line")))

    def marked(anchor: int) -> Column:
        text = F.col("line")[SHEET_COLS.index(anchor)]
        return F.lower(F.regexp_replace(text, r"(?U)\s+", "")).contains(marker.lower())

    sheets = lines.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.when(F.col("row") <= LAST_REGION_ROW,
                                                 F.struct("row", "line")))).alias("top"),
        F.array(*[F.min(F.when(marked(a), F.struct("row", "line"))) for a in ANCHORS])
        .alias("brands"))
    return top_per_group(sheets, ["path"], [F.col("sheet_idx")]).withColumn(
        "month", F.col("month").cast("int"))


def marker_rows(contents: DataFrame) -> DataFrame:
    """Per month sheet and block anchor, the brand row; NULL when there is none."""
    blocks = F.array(*[F.struct(F.lit(a).alias("anchor_col"),
                                F.col("brands")[i]["row"].alias("marker_row"))
                       for i, a in enumerate(ANCHORS)])
    return contents.select("path", "sheet_idx", F.inline(blocks))


# ---------------------------------------------------------------- 4. unpivot

def _unpivot(contents: DataFrame, used: bool) -> DataFrame:
    """One row per value column and region row of the used, or of the left-out, blocks.

    A block is used only when it and every block to its left have a brand row.
    """
    gap = F.array_position(F.transform("brands", lambda b: b.isNull()), True)
    first_left_out = F.when(gap == 0, len(BLOCKS)).otherwise(gap - 1)
    layout = F.array(*[F.struct(F.lit(i).alias("block"), F.lit(a).alias("anchor_col"),
                                F.lit(SHEET_COLS.index(a)).alias("anchor_at"),
                                F.lit(c).alias("col"), F.lit(SHEET_COLS.index(c)).alias("at"))
                       for i, (a, cols) in enumerate(BLOCKS) for c in cols])
    wanted = F.filter(layout, lambda b: (b["block"] < first_left_out) == F.lit(used))
    columns = contents.select("*", F.inline(wanted)).select(
        "path", "year", "month", "top", "anchor_col", "col", "at",
        F.col("top")[TYPE_ROW][F.col("anchor_at")].alias("type"),
        F.col("top")[SECTION_ROW][F.col("at")].alias("section"),
        F.col("brands")[F.col("block")].isNull().alias("own_marker_missing"),
        F.col("brands")[F.col("block")]["line"][F.col("at")].alias("brand_text"))
    rows = F.explode(F.sequence(F.lit(FIRST_REGION_ROW), F.lit(LAST_REGION_ROW)))
    return columns.select("*", rows.alias("row")).withColumn(
        "line", F.col("top")[F.col("row")]).select(
        "path", "row", "col", "year", "month", F.col("line")[SHEET_COLS.index(REGION_COL)].alias("region"), "type", "section",
        F.col("line")[F.col("at")].alias("quantity_text"), "brand_text", "anchor_col",
        "own_marker_missing")


def market_history(catalog: DataFrame, cells: DataFrame,
                   marker: str = BRAND_MARKER) -> DataFrame:
    """One fact row per used block, value column and region row of each loaded sheet.

    A missing cell gives NULL, so a full sheet always gives 480 rows.
    """
    return _unpivot(sheet_contents(catalog, cells, marker), used=True).select(*HISTORY_COLUMNS)


def dropped_blocks(catalog: DataFrame, cells: DataFrame,
                   marker: str = BRAND_MARKER) -> DataFrame:
    """The blocks that ``market_history`` leaves out, with the registrations lost with them.

    ``own_marker_missing`` tells a block without a brand row from one that only stands to the
    right of such a block.
    """
    rows = _unpivot(sheet_contents(catalog, cells, marker), used=False)
    return rows.groupBy("path", "anchor_col", "year", "month", "type", "own_marker_missing").agg(
        F.coalesce(F.sum(parse_decimal_text("quantity_text")), F.lit(0.0)).alias("registrations"))


# ---------------------------------------------------------------- 5. load status

def ingest_status(files: DataFrame, cells: DataFrame) -> DataFrame:
    """A load status for every listed file, so no file is silently lost.

    The first that applies: ``skipped`` (not ``.xlsx``), ``no period``, ``invalid month``,
    ``duplicate`` (another file was chosen for its folder and month), ``unreadable`` (no
    cells), ``no sheet`` (no sheet holds its month), otherwise ``ok``.
    """
    catalog = file_catalog(files)
    found = (cells.select("path", "sheet").distinct()
             .join(catalog.where("chosen").select("path", "month"), "path")
             .groupBy("path").agg(F.max(_holds_month("sheet", "month")).alias("_sheet")))
    out = (files.select("path").join(catalog.select("path", "year", "month", "chosen"),
                                     "path", "left").join(found, "path", "left"))
    status = (F.when(~F.col("path").endswith(".xlsx"), F.lit("skipped"))
              .when(F.col("year").isNull() | F.col("month").isNull(), F.lit("no period"))
              .when(~F.col("month").between("01", "12"), F.lit("invalid month"))
              .when(~F.col("chosen"), F.lit("duplicate"))
              .when(F.col("_sheet").isNull(), F.lit("unreadable"))
              .when(~F.col("_sheet"), F.lit("no sheet"))
              .otherwise(F.lit("ok")))
    return out.select("path", "year", "month", status.alias("status"))


def duplicate_check(catalog: DataFrame, cells: DataFrame) -> DataFrame:
    """Each workbook passed over as a duplicate, compared with the one loaded for its month.

    Both are read by the same rules. ``facts`` and ``registrations`` describe the duplicate,
    ``chosen_facts`` and ``chosen_registrations`` the loaded file, and ``differing`` counts the
    cells that both have with unequal quantities. A loaded file without facts is a lost month.
    """
    period = ["folder", "year", "month"]
    chosen = catalog.where("chosen").select(*period, F.col("path").alias("chosen_path"))
    pairs = materialize(catalog.where("NOT chosen").join(chosen, period)
                        .select("path", "chosen_path", "year", "month"), "market-duplicates")
    files = (pairs.select("path", "year", "month")
             .unionByName(pairs.select(F.col("chosen_path").alias("path"), "year", "month"))
             .distinct().withColumn("chosen", F.lit(True)))
    facts = materialize(market_history(files, cells).select(
        "path", "row", "col", parse_decimal_text("quantity_text").alias("quantity")),
        "market-compared-facts")
    totals = facts.groupBy("path").agg(F.count(F.lit(1)).alias("facts"),
                                       F.sum("quantity").alias("registrations"))
    of_chosen = totals.toDF("chosen_path", "chosen_facts", "chosen_registrations")
    differing = (facts.join(pairs.select("path", "chosen_path"), "path")
                 .join(facts.toDF("chosen_path", "row", "col", "_loaded"),
                       ["chosen_path", "row", "col"])
                 .where(~F.col("quantity").eqNullSafe(F.col("_loaded")))
                 .groupBy("path").agg(F.count(F.lit(1)).alias("differing")))
    out = (pairs.join(totals, "path", "left").join(of_chosen, "chosen_path", "left")
           .join(differing, "path", "left").na.fill(0))
    return out.select("path", "chosen_path", "facts", "chosen_facts", "differing",
                      "registrations", "chosen_registrations")


# ---------------------------------------------------------------- 6. cleaning

def most_frequent(df: DataFrame, c: str) -> Column:
    """The most frequent non-NULL value of a column, smallest on ties, as a scalar.

    Counted per value in a distributed aggregate; only the winner reaches the plan, as a
    scalar subquery.
    """
    counts = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.agg(F.max(F.struct(F.col("_n"), (-F.col(c)).alias("_neg"))).alias("_b"))
    return best.select(-F.col("_b._neg")).scalar()


def section_corrections(fixes: DataFrame) -> DataFrame:
    return fixes.select("type", "old_section", "new_section").dropDuplicates(
        ["type", "old_section"])


def clean_market(history: DataFrame, fixes: DataFrame) -> DataFrame:
    """Numeric quantities with gaps filled, brand count kept, size classes corrected.

    * ``quantity``: the text without surrounding blanks read as a decimal number; gaps
      take the most frequent quantity of the whole table (smallest on ties).
    * ``brand_quantity``: the brand text read the same way, not filled; ``brand_label``
      is the trimmed text where it is a number, else ``Other``.
    * ``section``: corrected by the (type, old section) rule table, before the loader
      type label is renamed, since the rules use the old label.
    """
    parsed = history.withColumn("quantity", parse_decimal_text("quantity_text"))
    fill = most_frequent(parsed, "quantity")
    rules = section_corrections(fixes)
    out = (parsed.withColumn("quantity", F.coalesce(F.col("quantity"), fill))
           .withColumn("brand_quantity", parse_decimal_text("brand_text"))
           .withColumn("brand_label", F.when(F.col("brand_quantity").isNotNull(),
                                             F.trim("brand_text"))
                       .otherwise(F.lit(MISSING_BRAND_LABEL))))
    out = out.join(rules.withColumnRenamed("old_section", "section"),
                   ["type", "section"], "left")
    out = out.withColumn("section", F.coalesce("new_section", "section"))
    renamed = F.col("type")
    for old, new in TYPE_RENAMES:
        renamed = F.replace(renamed, F.lit(old), F.lit(new))
    return out.withColumn("type", renamed).select(*CLEAN_COLUMNS)


def quantity_fill_report(history: DataFrame) -> DataFrame:
    """The value used to fill missing quantities, how many it filled, and how many of
    those had text that is not a number."""
    parsed = history.withColumn("quantity", parse_decimal_text("quantity_text"))
    fill = most_frequent(parsed, "quantity")
    missing = F.col("quantity").isNull()
    return parsed.agg(
        F.count(F.when(missing, 1)).alias("filled"),
        F.count(F.when(missing & F.col("quantity_text").isNotNull(), 1)).alias("unparseable")
    ).select(fill.alias("fill_value"), "filled", "unparseable")


def write_clean(clean: DataFrame, path: str) -> None:
    """Write the clean table partitioned by year and month; a month rewrite replaces it only.

    Range partitioning on the full fact key spreads a large month over several tasks.
    """
    (clean.orderBy("year", "month", "path", "row", "col")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(path))


# ---------------------------------------------------------------- analyses

def monthly_section_average(clean: DataFrame) -> DataFrame:
    """Per type, calendar month and size class: total, years seen and average per year."""
    rows = clean.where(F.col("type").isNotNull() & F.col("month").isNotNull()
                       & F.col("section").isNotNull())
    out = rows.groupBy("type", "month", "section").agg(
        F.sum("quantity").alias("total_quantity"), F.count_distinct("year").alias("years"))
    return out.withColumn("average_quantity",
                          F.try_divide(F.col("total_quantity"), F.col("years")))


def top_section_per_month(averages: DataFrame) -> DataFrame:
    """Per type and month, the size class with the highest average (ties: smallest label)."""
    return top_per_group(averages, ["type", "month"],
                         [F.col("average_quantity").desc_nulls_last(), F.col("section")])


def mean_of_top_sections(top: DataFrame) -> DataFrame:
    """Per month, the plain mean of the types' winning averages."""
    return top.groupBy("month").agg(F.avg("average_quantity").alias("mean_top_average"))


def yearly_trend(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("type").isNotNull()).groupBy("year", "type")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("total_quantity")))


def seasonality(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("type").isNotNull()).groupBy("month", "type")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("total_quantity")))


def month_series(clean: DataFrame) -> DataFrame:
    """Monthly totals per type and (trimmed, upper-cased) region, keyed by the month start.

    Brand counts repeat on every region row of a sheet, so ``brand_quantity`` is a
    per-region figure, never a national one.
    """
    rows = clean.where(F.col("type").isNotNull() & F.col("region").isNotNull())
    return rows.groupBy(F.make_date("year", "month", F.lit(1)).alias("month_start"), "type",
                        F.upper(F.trim("region")).alias("region")).agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum("brand_quantity").alias("brand_quantity"))


def quantity_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Row count and approximate quartiles and 95th percentile of quantity per type."""
    q = F.percentile_approx("quantity", [0.25, 0.5, 0.75, 0.95], accuracy)
    return (clean.where(F.col("type").isNotNull()).groupBy("type")
            .agg(F.count(F.lit(1)).alias("cells"), q.alias("_q"))
            .select("type", "cells", *[F.col("_q")[i].alias(n) for i, n in
                                       enumerate(["p25", "p50", "p75", "p95"])]))


def section_label_audit(history: DataFrame, clean: DataFrame) -> DataFrame:
    """Size classes seen under each type, before (``raw``) and after (``clean``) fixing."""
    def audit(df: DataFrame, stage: str) -> DataFrame:
        return distinct_values_by(df, "type", "section").select(
            F.lit(stage).alias("stage"), "type", F.col("values").alias("sections"), "has_null")
    return audit(history, "raw").unionByName(audit(clean, "clean"))


def brand_share(clean: DataFrame) -> DataFrame:
    """The tracked brand's share of registrations per year, month, type and size class.

    A sheet's brand count sits once per value column but is repeated on each region row of
    the fact table, so it is taken once per (file, column) before adding up; totals add
    the region rows. Columns without a brand count add to the totals only.
    """
    per_column = (clean.where(F.col("type").isNotNull() & F.col("section").isNotNull())
                  .groupBy("path", "col", "year", "month", "type", "section")
                  .agg(F.max("brand_quantity").alias("brand_units"),
                       F.sum("quantity").alias("total_units")))
    out = per_column.groupBy("year", "month", "type", "section").agg(
        F.coalesce(F.sum("brand_units"), F.lit(0.0)).alias("brand_units"),
        F.sum("total_units").alias("total_units"))
    return out.withColumn("brand_share", F.try_divide(F.col("brand_units"),
                                                      F.nullif(F.col("total_units"), F.lit(0.0))))


# ---------------------------------------------------------------- dimensions

def numbered(values: DataFrame, c: str, id_col: str) -> DataFrame:
    """Distinct non-NULL values numbered from 1 in ascending (code point) order.

    Dimension values are few, so numbering the distinct values in one ordered window is
    cheap; the facts themselves are never ordered globally.
    """
    distinct = values.select(c).where(F.col(c).isNotNull()).distinct()
    return distinct.select(F.row_number().over(Window.orderBy(c)).cast("int").alias(id_col), c)


def year_dimension(clean: DataFrame) -> DataFrame:
    return numbered(clean, "year", "year_id")


def region_dimension(clean: DataFrame) -> DataFrame:
    return numbered(clean, "region", "region_id")


def month_dimension(spark: SparkSession) -> DataFrame:
    """The twelve months: ``month_id`` 1-12 and the zero-padded ``month`` label."""
    return spark.range(1, 13).select(F.col("id").cast("int").alias("month_id"),
                                     F.lpad(F.col("id").cast("string"), 2, "0").alias("month"))


def type_section_dimension(clean: DataFrame) -> DataFrame:
    """Distinct ``type section`` labels; NULL when either part is missing."""
    return clean.select(F.concat("type", F.lit(" "), "section").alias("label")).distinct()


def load_star(clean: DataFrame, table: str) -> None:
    """Load the star schema at ``table``: four dimensions and the facts keyed to them.

    ``month``, ``year``, ``region`` and ``type_section`` are the dimensions; ``facts`` has one row for each
    clean row. All five go to new folders and are published together, so readers never see facts of
    one load with dimensions of another, and a stop in between leaves the earlier load readable.
    """
    spark, folder = clean.sparkSession, new_folder()
    clean = materialize(clean, "market-star")

    def save(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{table}/{folder}/{name}")
        return read_written(rows, f"{table}/{folder}/{name}")

    save("month", month_dimension(spark))
    save("type_section", type_section_dimension(clean))
    years = save("year", year_dimension(clean))
    regions = save("region", region_dimension(clean))
    save("facts", clean.join(years, "year", "left").join(regions, "region", "left").select(
        "path", "row", "col", F.col("month").alias("month_id"), "year_id", "region_id",
        F.concat("type", F.lit(" "), "section").alias("type_section"),
        F.make_date("year", "month", F.lit(1)).alias("full_date"), "quantity", "brand_quantity"))
    names = ("month", "year", "region", "type_section", "facts")
    publish(spark, table, {name: f"{folder}/{name}" for name in names})


def read_star(spark: SparkSession, table: str, name: str) -> DataFrame:
    """``facts`` or a dimension of the last complete load."""
    return spark.read.parquet(f"{table}/{published(spark, table)[name]}")


# ---------------------------------------------------------------- profiles

def profile_columns(df: DataFrame) -> DataFrame:
    """Per column, in order: position, name, Spark type name, non-NULL count, row count."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null")) for i, f in enumerate(fields)]))
    return counts.select(stacked.alias("p"), "_rows").select(
        "p.position", "p.column_name", "p.data_type", "p.non_null",
        F.col("_rows").alias("rows"))


def null_ratio(df: DataFrame, stage: str) -> DataFrame:
    """Per column, the share of NULL rows (0 for an empty table) and whether any is NULL."""
    names = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_z{i}")
                   for i, c in enumerate(names)])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                           F.col(f"_z{i}").alias("nulls"))
                                  for i, c in enumerate(names)]))
    out = agg.select(stacked.alias("s"), "_rows").select(
        F.lit(stage).alias("stage"), "s.column_name",
        F.coalesce(F.try_divide(F.col("s.nulls").cast("double"), F.col("_rows").cast("double")),
                   F.lit(0.0)).alias("null_fraction"),
        (F.col("s.nulls") > 0).alias("has_null"))
    return out


def null_ratios(history: DataFrame, clean: DataFrame) -> DataFrame:
    return null_ratio(history, "raw").unionByName(null_ratio(clean, "clean")).orderBy(
        "stage", "null_fraction")


def null_mask(history: DataFrame) -> DataFrame:
    """Per fact row, a missing flag for each descriptive column (the heat-map table)."""
    flags = {"region_null": "region", "type_null": "type", "section_null": "section",
             "quantity_null": "quantity_text", "brand_null": "brand_text"}
    return history.select("path", "row", "col",
                          *[F.col(c).isNull().alias(a) for a, c in flags.items()])


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column.

    The columns are stacked into (column_name, value) pairs first, so one aggregate
    covers all of them.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
        for c in columns])).alias("s")).select("s.column_name", "s.v")
    q = F.percentile("v", [0.25, 0.5, 0.75])
    out = stacked.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"), F.min("v").alias("min"), q.alias("_q"),
        F.max("v").alias("max"))
    return out.select("column_name", "count", "mean",
                      F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
                      F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"), "max")


# ---------------------------------------------------------------- jobs over a folder

def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "market_files")


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "market_cells")


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return market_history(catalog_job(spark, folder), _cells(spark, folder))


def _stored_history(spark: SparkSession, folder: str) -> DataFrame:
    """The raw facts, written once: cleaning reads them for the fill value and for the rows."""
    return materialize(_history(spark, folder), "market-facts")


def _clean(history: DataFrame, folder: str) -> DataFrame:
    return clean_market(history, read_table(history.sparkSession, folder, "section_fixes"))


def clean_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The clean fact table of ``folder``, not written: a report computes only what it needs."""
    return _clean(_stored_history(spark, folder), folder)


def history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw facts and the load status of every file, and return the facts."""
    path = job_dir(spark, "market-history")
    ingest_status_job(spark, folder).write.parquet(f"{path}/status")
    facts = _history(spark, folder)
    facts.write.parquet(f"{path}/facts")
    return read_written(facts, f"{path}/facts")


def clean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean facts by year and month, and return what was written."""
    clean, path = clean_facts(spark, folder), job_dir(spark, "market-clean")
    write_clean(clean, path)
    return read_written(clean, path)


def catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    return file_catalog(_files(spark, folder))


def month_sheet_job(spark: SparkSession, folder: str) -> DataFrame:
    return month_sheets(catalog_job(spark, folder), _cells(spark, folder))


def brand_row_job(spark: SparkSession, folder: str) -> DataFrame:
    return marker_rows(sheet_contents(catalog_job(spark, folder), _cells(spark, folder)))


def dropped_blocks_job(spark: SparkSession, folder: str) -> DataFrame:
    return dropped_blocks(catalog_job(spark, folder), _cells(spark, folder))


def duplicate_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_check(catalog_job(spark, folder), _cells(spark, folder))


def ingest_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_status(_files(spark, folder), _cells(spark, folder))


def quantity_fill_job(spark: SparkSession, folder: str) -> DataFrame:
    return quantity_fill_report(_stored_history(spark, folder))


def section_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    history = _stored_history(spark, folder)
    return section_label_audit(history, _clean(history, folder))


def profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile_columns(_history(spark, folder))


def describe_job(spark: SparkSession, folder: str) -> DataFrame:
    return describe_numeric(clean_facts(spark, folder), ["year", "month", "quantity",
                                                       "brand_quantity"])


def null_ratio_job(spark: SparkSession, folder: str) -> DataFrame:
    history = _stored_history(spark, folder)
    return null_ratios(history, _clean(history, folder))


def null_mask_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_mask(_history(spark, folder))


def monthly_section_average_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_section_average(clean_facts(spark, folder))


def top_section_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_section_per_month(monthly_section_average(clean_facts(spark, folder)))


def mean_of_top_job(spark: SparkSession, folder: str) -> DataFrame:
    return mean_of_top_sections(top_section_job(spark, folder))


def yearly_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return yearly_trend(clean_facts(spark, folder))


def seasonality_job(spark: SparkSession, folder: str) -> DataFrame:
    return seasonality(clean_facts(spark, folder))


def month_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return month_series(clean_facts(spark, folder))


def quantity_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return quantity_quantiles(clean_facts(spark, folder))


def brand_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return brand_share(clean_facts(spark, folder))


def star_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema from the clean facts, and return its fact table."""
    path = job_dir(spark, "market-star")
    load_star(clean_facts(spark, folder), path)
    return read_star(spark, path, "facts")


def year_dimension_job(spark: SparkSession, folder: str) -> DataFrame:
    return year_dimension(clean_facts(spark, folder))


def region_dimension_job(spark: SparkSession, folder: str) -> DataFrame:
    return region_dimension(clean_facts(spark, folder))


def type_section_dimension_job(spark: SparkSession, folder: str) -> DataFrame:
    return type_section_dimension(clean_facts(spark, folder))


# ---------------------------------------------------------------- the same reports in SQL
# The pipeline in plain SQL over the input tables (DuckDB dialect), used by the tests as
# an independent statement of what each stage returns.

def _month_case_sql(expr: str) -> str:
    branches = " ".join(f"WHEN contains({expr}, '{m}') THEN replace({expr}, '{m}', '{i:02d}')"
                        for i, m in enumerate(MONTH_NAMES, 1))
    return f"CASE {branches} ELSE {expr} END"


_LAYOUT_VALUES = ", ".join(f"({i}, {a}, {c})" for i, (a, cs) in enumerate(BLOCKS) for c in cs)
_ANCHOR_VALUES = ", ".join(f"({i}, {a})" for i, (a, _) in enumerate(BLOCKS))
_SHEET_NAMES_SQL = "[" + ", ".join(f"'{m}'" for m in MONTH_NAMES_CAPITALISED) + "]"

MARKET_FILE_CATALOG_SQL = rf"""
WITH f AS (SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
                  regexp_extract(path, '[^/]*$') AS file_name, lower(regexp_extract(path, '[^/]*$')) AS n0
           FROM market_files WHERE suffix(path, '.xlsx')),
m AS (SELECT *, replace({_month_case_sql('n0')}, ' ', '-') AS n1 FROM f),
p AS (SELECT *, regexp_replace(regexp_replace(n1, '{STALE_YEAR}', '\1'),
                  '[^0-9.\-]', '', 'g') AS n2 FROM m),
y AS (SELECT path, folder, file_name, nullif(regexp_extract(n2, '(\d{{4}})', 1), '') AS year,
             nullif(regexp_extract(n2, '\D(\d{{2}})\D', 1), '') AS month FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY folder, year, month ORDER BY path) AS rn FROM y)
SELECT path, folder, file_name, year, month,
       CASE WHEN year IS NOT NULL AND month IS NOT NULL THEN 'analiza_mb_' || year || '_' || month || '.xlsx' END
         AS canonical_name,
       coalesce(year IS NOT NULL AND month BETWEEN '01' AND '12' AND rn = 1, false) AS chosen
FROM r
"""

MONTH_SHEET_CHOICE_SQL = f"""
WITH cat AS ({MARKET_FILE_CATALOG_SQL}),
sheets AS (SELECT DISTINCT path, sheet, sheet_idx FROM market_cells
           WHERE path IN (SELECT path FROM cat WHERE chosen)),
cand AS (SELECT s.*, row_number() OVER (PARTITION BY s.path ORDER BY s.sheet_idx) AS rn
         FROM sheets s JOIN cat c ON s.path = c.path
         WHERE c.chosen AND (contains(s.sheet, c.month)
               OR contains(s.sheet, list_extract({_SHEET_NAMES_SQL}, CAST(c.month AS INTEGER)))))
SELECT path, sheet, sheet_idx FROM cand WHERE rn = 1
"""

BRAND_ROW_LOCATION_SQL = rf"""
WITH choice AS ({MONTH_SHEET_CHOICE_SQL}),
anchors AS (SELECT anchor_col FROM (VALUES {_ANCHOR_VALUES}) t(block_no, anchor_col)),
hits AS (SELECT path, sheet_idx, col AS anchor_col, min("row") AS marker_row FROM market_cells
         WHERE col IN (SELECT anchor_col FROM anchors)
           AND contains(lower(regexp_replace(value, '\s', '', 'g')), '{BRAND_MARKER}')
         GROUP BY 1, 2, 3)
SELECT c.path, c.sheet_idx, CAST(a.anchor_col AS INTEGER) AS anchor_col, h.marker_row
FROM choice c CROSS JOIN anchors a
LEFT JOIN hits h ON h.path = c.path AND h.sheet_idx = c.sheet_idx AND h.anchor_col = a.anchor_col
"""

MARKET_HISTORY_SQL = f"""
WITH cat AS ({MARKET_FILE_CATALOG_SQL}),
markers AS ({BRAND_ROW_LOCATION_SQL}),
blocks AS (SELECT m.*, b.block_no FROM markers m JOIN (VALUES {_ANCHOR_VALUES}) b(block_no, anchor_col)
           ON m.anchor_col = b.anchor_col),
gap AS (SELECT path, sheet_idx, min(block_no) AS first_gap FROM blocks WHERE marker_row IS NULL GROUP BY 1, 2),
used AS (SELECT b.* FROM blocks b LEFT JOIN gap g ON g.path = b.path AND g.sheet_idx = b.sheet_idx
         WHERE b.block_no < coalesce(g.first_gap, {len(BLOCKS)})),
grid AS (SELECT u.path, u.sheet_idx, u.anchor_col, u.marker_row, l.col, CAST(r.r AS INTEGER) AS "row",
                CAST(c.year AS INTEGER) AS year, CAST(c.month AS INTEGER) AS month
         FROM used u JOIN (VALUES {_LAYOUT_VALUES}) l(block_no, anchor_col, col)
           ON l.block_no = u.block_no AND l.anchor_col = u.anchor_col
         JOIN cat c ON c.path = u.path
         CROSS JOIN range({FIRST_REGION_ROW}, {LAST_REGION_ROW + 1}) r(r))
SELECT g.path, g."row", CAST(g.col AS INTEGER) AS col, g.year, g.month, rc.value AS region, tc.value AS type,
       sc.value AS section, vc.value AS quantity_text, bc.value AS brand_text
FROM grid g
LEFT JOIN market_cells rc ON rc.path = g.path AND rc.sheet_idx = g.sheet_idx AND rc."row" = g."row"
     AND rc.col = {REGION_COL}
LEFT JOIN market_cells tc ON tc.path = g.path AND tc.sheet_idx = g.sheet_idx AND tc."row" = {TYPE_ROW}
     AND tc.col = g.anchor_col
LEFT JOIN market_cells sc ON sc.path = g.path AND sc.sheet_idx = g.sheet_idx AND sc."row" = {SECTION_ROW}
     AND sc.col = g.col
LEFT JOIN market_cells vc ON vc.path = g.path AND vc.sheet_idx = g.sheet_idx AND vc."row" = g."row"
     AND vc.col = g.col
LEFT JOIN market_cells bc ON bc.path = g.path AND bc.sheet_idx = g.sheet_idx AND bc."row" = g.marker_row
     AND bc.col = g.col
"""

MARKET_INGEST_STATUS_SQL = f"""
WITH cat AS ({MARKET_FILE_CATALOG_SQL}),
choice AS ({MONTH_SHEET_CHOICE_SQL})
SELECT f.path, c.year, c.month,
  CASE WHEN NOT suffix(f.path, '.xlsx') THEN 'skipped'
       WHEN c.year IS NULL OR c.month IS NULL THEN 'no period'
       WHEN NOT (c.month BETWEEN '01' AND '12') THEN 'invalid month'
       WHEN NOT c.chosen THEN 'duplicate'
       WHEN f.path NOT IN (SELECT DISTINCT path FROM market_cells) THEN 'unreadable'
       WHEN f.path NOT IN (SELECT path FROM choice) THEN 'no sheet'
       ELSE 'ok' END AS status
FROM market_files f LEFT JOIN cat c ON c.path = f.path
"""

_DECIMAL_SQL = r"CASE WHEN regexp_full_match(trim({c}), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(trim({c}) AS DOUBLE) END"

MARKET_DROPPED_BLOCKS_SQL = f"""
WITH cat AS ({MARKET_FILE_CATALOG_SQL}),
blocks AS (SELECT m.*, b.block_no FROM ({BRAND_ROW_LOCATION_SQL}) m
           JOIN (VALUES {_ANCHOR_VALUES}) b(block_no, anchor_col) ON m.anchor_col = b.anchor_col),
lost AS (SELECT b.* FROM blocks b WHERE EXISTS (
           SELECT 1 FROM blocks e WHERE e.path = b.path AND e.block_no <= b.block_no AND e.marker_row IS NULL)),
sums AS (SELECT l.path, l.anchor_col, sum({_DECIMAL_SQL.format(c='v.value')}) AS registrations
         FROM lost l JOIN (VALUES {_LAYOUT_VALUES}) y(block_no, anchor_col, col) ON y.block_no = l.block_no
         JOIN market_cells v ON v.path = l.path AND v.sheet_idx = l.sheet_idx AND v.col = y.col
              AND v."row" BETWEEN {FIRST_REGION_ROW} AND {LAST_REGION_ROW} GROUP BY 1, 2)
SELECT l.path, l.anchor_col, CAST(c.year AS INTEGER) AS year, CAST(c.month AS INTEGER) AS month, t.value AS type,
       l.marker_row IS NULL AS own_marker_missing, coalesce(s.registrations, 0) AS registrations
FROM lost l JOIN cat c ON c.path = l.path LEFT JOIN sums s ON s.path = l.path AND s.anchor_col = l.anchor_col
LEFT JOIN market_cells t ON t.path = l.path AND t.sheet_idx = l.sheet_idx AND t."row" = {TYPE_ROW}
     AND t.col = l.anchor_col
"""

CLEAN_MARKET_SQL = f"""
WITH h AS ({MARKET_HISTORY_SQL}),
q AS (SELECT *, {_DECIMAL_SQL.format(c='quantity_text')} AS qn, {_DECIMAL_SQL.format(c='brand_text')} AS bq FROM h),
fill AS (SELECT qn FROM q WHERE qn IS NOT NULL GROUP BY qn ORDER BY count(*) DESC, qn ASC LIMIT 1),
fx AS (SELECT DISTINCT type, old_section, new_section FROM section_fixes)
SELECT q.path, q."row", q.col, q.year, q.month, q.region,
       replace(q.type, '{TYPE_RENAMES[0][0]}', '{TYPE_RENAMES[0][1]}') AS type,
       coalesce(fx.new_section, q.section) AS section,
       coalesce(q.qn, (SELECT qn FROM fill)) AS quantity, q.bq AS brand_quantity,
       CASE WHEN q.bq IS NOT NULL THEN trim(q.brand_text) ELSE '{MISSING_BRAND_LABEL}' END AS brand_label
FROM q LEFT JOIN fx ON fx.type = q.type AND fx.old_section = q.section
"""

QUANTITY_MODE_FILL_SQL = f"""
WITH h AS ({MARKET_HISTORY_SQL}),
q AS (SELECT *, {_DECIMAL_SQL.format(c='quantity_text')} AS qn FROM h),
fill AS (SELECT qn FROM q WHERE qn IS NOT NULL GROUP BY qn ORDER BY count(*) DESC, qn ASC LIMIT 1)
SELECT (SELECT qn FROM fill) AS fill_value, count(*) FILTER (WHERE qn IS NULL) AS filled,
       count(*) FILTER (WHERE qn IS NULL AND quantity_text IS NOT NULL) AS unparseable
FROM q
"""

MONTHLY_SECTION_AVERAGE_SQL = f"""
WITH c AS ({CLEAN_MARKET_SQL})
SELECT type, month, section, sum(quantity) AS total_quantity, count(DISTINCT year) AS years,
       sum(quantity) / nullif(count(DISTINCT year), 0) AS average_quantity
FROM c WHERE type IS NOT NULL AND month IS NOT NULL AND section IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_SECTION_PER_MONTH_SQL = f"""
SELECT type, month, section, total_quantity, years, average_quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY type, month ORDER BY average_quantity DESC NULLS LAST, section) AS rn
  FROM ({MONTHLY_SECTION_AVERAGE_SQL})) WHERE rn = 1
"""

MEAN_OF_TOP_SECTIONS_SQL = f"""
SELECT month, avg(average_quantity) AS mean_top_average FROM ({TOP_SECTION_PER_MONTH_SQL}) GROUP BY month
"""

YEARLY_TREND_SQL = f"""
SELECT year, type, coalesce(sum(quantity), 0.0) AS total_quantity FROM ({CLEAN_MARKET_SQL})
WHERE type IS NOT NULL GROUP BY 1, 2
"""

SEASONALITY_SQL = f"""
SELECT month, type, coalesce(sum(quantity), 0.0) AS total_quantity FROM ({CLEAN_MARKET_SQL})
WHERE type IS NOT NULL GROUP BY 1, 2
"""

MARKET_MONTH_SERIES_SQL = f"""
SELECT make_date(year, month, 1) AS month_start, type, upper(trim(region)) AS region,
       sum(quantity) AS total_quantity, sum(brand_quantity) AS brand_quantity
FROM ({CLEAN_MARKET_SQL}) WHERE type IS NOT NULL AND region IS NOT NULL GROUP BY 1, 2, 3
"""

YEAR_DIMENSION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS year_id, year
FROM (SELECT DISTINCT year FROM ({CLEAN_MARKET_SQL}) WHERE year IS NOT NULL)
"""

REGION_DIMENSION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY region) AS INTEGER) AS region_id, region
FROM (SELECT DISTINCT region FROM ({CLEAN_MARKET_SQL}) WHERE region IS NOT NULL)
"""

TYPE_SECTION_DIMENSION_SQL = f"""
SELECT DISTINCT type || ' ' || section AS label FROM ({CLEAN_MARKET_SQL})
"""

SECTION_LABEL_AUDIT_SQL = f"""
SELECT 'raw' AS stage, type, list_sort(list_distinct(list(section))) AS sections, bool_or(section IS NULL) AS has_null
FROM ({MARKET_HISTORY_SQL}) WHERE type IS NOT NULL GROUP BY type
UNION ALL
SELECT 'clean', type, list_sort(list_distinct(list(section))), bool_or(section IS NULL)
FROM ({CLEAN_MARKET_SQL}) WHERE type IS NOT NULL GROUP BY type
"""

MARKET_NULL_MASK_SQL = f"""
SELECT path, "row", col, region IS NULL AS region_null, type IS NULL AS type_null, section IS NULL AS section_null,
       quantity_text IS NULL AS quantity_null, brand_text IS NULL AS brand_null
FROM ({MARKET_HISTORY_SQL})
"""

MARKET_BRAND_SHARE_SQL = f"""
WITH c AS ({CLEAN_MARKET_SQL}),
pc AS (SELECT path, col, year, month, type, section, max(brand_quantity) AS brand_units,
              sum(quantity) AS total_units
       FROM c WHERE type IS NOT NULL AND section IS NOT NULL
       GROUP BY 1, 2, 3, 4, 5, 6)
SELECT year, month, type, section, coalesce(sum(brand_units), 0) AS brand_units,
       sum(total_units) AS total_units,
       coalesce(sum(brand_units), 0) / nullif(sum(total_units), 0) AS brand_share
FROM pc GROUP BY 1, 2, 3, 4
"""

_HISTORY_TYPES = (("path", "string"), ("row", "int"), ("col", "int"), ("year", "int"),
                  ("month", "int"), ("region", "string"), ("type", "string"),
                  ("section", "string"), ("quantity_text", "string"), ("brand_text", "string"))

MARKET_PROFILE_SQL = f"""
WITH h AS ({MARKET_HISTORY_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f'count("{c}") AS non_null, count(*) AS rows FROM h'
    for i, (c, t) in enumerate(_HISTORY_TYPES, 1))


def _null_ratio_sql(stage: str, table: str, columns) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{stage}' AS stage, '{c}' AS column_name, "
        f'coalesce(count(*) FILTER (WHERE "{c}" IS NULL) / nullif(count(*), 0), 0.0) AS null_fraction, '
        f'count(*) FILTER (WHERE "{c}" IS NULL) > 0 AS has_null FROM {table}'
        for c in columns)


MARKET_NULL_RATIO_SQL = f"""
WITH h AS ({MARKET_HISTORY_SQL}), c AS ({CLEAN_MARKET_SQL})
{_null_ratio_sql("raw", "h", HISTORY_COLUMNS)}
UNION ALL
{_null_ratio_sql("clean", "c", CLEAN_COLUMNS)}
"""

MARKET_DESCRIBE_SQL = f"""
WITH c AS ({CLEAN_MARKET_SQL}),
s AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS column_name, CAST({x} AS DOUBLE) AS v FROM c"
    for x in ("year", "month", "quantity", "brand_quantity")) + """)
SELECT column_name, count(v) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM s GROUP BY column_name
"""

MARKET_STAR_FACTS_SQL = f"""
WITH c AS ({CLEAN_MARKET_SQL}), y AS ({YEAR_DIMENSION_SQL}), r AS ({REGION_DIMENSION_SQL})
SELECT c.path, c."row", c.col, c.month AS month_id, y.year_id, r.region_id,
       c.type || ' ' || c.section AS type_section, make_date(c.year, c.month, 1) AS full_date,
       c.quantity, c.brand_quantity
FROM c LEFT JOIN y ON c.year = y.year LEFT JOIN r ON c.region = r.region
"""
