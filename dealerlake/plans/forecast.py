"""Sales forecast: a random-forest regression of monthly registrations.

Features are year, month and integer codes of region, machine type and size class; the
target is the quantity of a fact row. Codes are fitted once on the whole clean table and
reused for scoring, so a label always gets the same code. The held-out rows are chosen by
a hash of the seed and the row's identity, so the split does not depend on partitioning
or on the order rows arrive in. The forecast scores every future month for every region
and every (type, size class) pair observed together.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.operators import forest
from dealerlake.operators.materialize import materialize
from dealerlake.plans.market import clean_facts
from dealerlake.session import job_dir

CODED_FEATURES = ("region", "type", "section")
FEATURE_COLUMNS = ["year", "month", "region_code", "type_code", "section_code"]
TEST_SHARE = 0.2
SEED = 42
TREES = 100
# Hash buckets used to draw the held-out share.
SPLIT_BUCKETS = 1 << 20
FIRST_PERIOD = date(2024, 10, 1)
PERIODS = 15


def label_encoding(clean: DataFrame, features: Sequence[str] = CODED_FEATURES) -> DataFrame:
    """Codes from 0 for each feature's distinct non-NULL labels, in code-point order."""
    stacked = clean.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("label")) for f in features]))
        .alias("s")).select("s.feature", "s.label").where(F.col("label").isNotNull()).distinct()
    w = Window.partitionBy("feature").orderBy("label")
    return stacked.select("feature", "label", (F.row_number().over(w) - 1).cast("int")
                          .alias("code"))


def encode(df: DataFrame, codes: DataFrame, features: Sequence[str] = CODED_FEATURES) -> DataFrame:
    """Attach ``<feature>_code`` columns; rows with a label missing from the codes drop out."""
    out = df
    for f in features:
        side = codes.where(F.col("feature") == f).select(F.col("label").alias(f),
                                                         F.col("code").alias(f"{f}_code"))
        out = out.join(side, f, "inner")
    return out


def modelling_rows(clean: DataFrame) -> DataFrame:
    """Clean facts usable for the model: region, type and size class all present."""
    return clean.where(F.col("region").isNotNull() & F.col("type").isNotNull()
                       & F.col("section").isNotNull())


def split_flag(seed: int = SEED, test_share: float = TEST_SHARE,
               keys: Sequence[str] = ("path", "row", "col")):
    """True for held-out rows: a hash of the seed and the row's identity picks them."""
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(SPLIT_BUCKETS))
    return h < F.lit(int(test_share * SPLIT_BUCKETS))


def train_test_split(clean: DataFrame, seed: int = SEED,
                     test_share: float = TEST_SHARE) -> DataFrame:
    """One row per modelling row with ``is_test``; repeatable and not chronological."""
    return modelling_rows(clean).select("path", "row", "col",
                                        split_flag(seed, test_share).alias("is_test"))


def fit_forest(train: DataFrame, trees: int = TREES, seed: int = SEED, max_depth: int = 14,
               max_bins: int = 128) -> PipelineModel:
    """Random-forest regression of ``quantity`` on the feature columns.

    Every tree considers all features at each split; codes are plain numbers (not
    categories), so a split may separate any ranges of them.
    """
    return PipelineModel([forest.fit(train, FEATURE_COLUMNS, "quantity", trees, seed, max_depth, max_bins)])


def regression_metrics(scored: DataFrame, label: str = "quantity",
                       prediction: str = "prediction") -> DataFrame:
    """Rows, mean squared error and R² (against the population variance of the label)."""
    err = F.pow(F.col(label) - F.col(prediction), 2)
    return scored.agg(F.count(F.lit(1)).alias("test_rows"), F.avg(err).alias("mse"),
                      F.var_pop(label).alias("_var")).select(
        "test_rows", "mse", (F.lit(1.0) - F.try_divide(F.col("mse"), F.col("_var")))
        .alias("r2"))


def scoring_grid(clean: DataFrame, first: date = FIRST_PERIOD, periods: int = PERIODS) -> DataFrame:
    """Future months × distinct regions × observed (type, size class) pairs.

    Regions and months are small lists attached to each pair and exploded, so the grid
    is generated where the pairs live, without a cross join.
    """
    # Both the regions and the pairs come from the few distinct labels.
    clean = clean.select("region", "type", "section").distinct()
    regions = (clean.where(F.col("region").isNotNull())
               .agg(F.sort_array(F.collect_set("region"))).scalar())
    months = F.sequence(F.lit(first), F.add_months(F.lit(first), periods - 1),
                        F.expr("INTERVAL 1 MONTH"))
    pairs = (clean.where(F.col("type").isNotNull() & F.col("section").isNotNull())
             .select("type", "section").distinct())
    grid = pairs.select("type", "section", F.explode(regions).alias("region")).select(
        "*", F.explode(months).alias("period"))
    return grid.select(F.year("period").alias("year"), F.month("period").alias("month"),
                       "region", "type", "section")


def forecast_sales(model: PipelineModel, grid: DataFrame, codes: DataFrame) -> DataFrame:
    """Score the grid; round half to even and keep predictions above zero."""
    scored = model.transform(encode(grid, codes))
    return scored.select("year", "month", "region", "type", "section",
                         F.rint("prediction").cast("long").alias("predicted_quantity")).where(
        F.col("predicted_quantity") > 0)


class ForecastRun:
    """One training run over a clean fact table, materialised once for its several uses."""

    def __init__(self, clean: DataFrame, trees: int = TREES, seed: int = SEED):
        # The clean rows feed the codes, the split, training and the grid: write them once.
        self.clean = materialize(modelling_rows(clean), "forecast-rows")
        self.codes = materialize(label_encoding(self.clean), "forecast-codes")
        rows = encode(self.clean, self.codes).withColumn("is_test", split_flag(seed))
        self.train = rows.where(~F.col("is_test"))
        self.test = rows.where(F.col("is_test"))
        self.model = fit_forest(self.train, trees, seed)

    def metrics(self) -> DataFrame:
        return regression_metrics(self.model.transform(self.test))

    def baseline_mse(self) -> float:
        mean = self.train.agg(F.avg("quantity")).scalar()
        return self.test.agg(F.avg(F.pow(F.col("quantity") - mean, 2))).first()[0]

    def forecast(self) -> DataFrame:
        return forecast_sales(self.model, scoring_grid(self.clean), self.codes)

    def fit_summary(self) -> DataFrame:
        model = self.model.stages[-1]
        spark = self.clean.sparkSession
        importances = model.featureImportances.toArray().tolist()
        rows = [(f, float(v), model.getNumTrees) for f, v in zip(FEATURE_COLUMNS, importances)]
        summary = spark.createDataFrame(rows, "feature string, importance double, num_trees int")
        return summary.withColumn("train_rows", F.lit(self.train.count()))

    def write(self, path: str) -> None:
        """Write the forecast and record the held-out metrics with the run."""
        self.forecast().write.mode("overwrite").parquet(f"{path}/forecast")
        self.metrics().write.mode("overwrite").parquet(f"{path}/metrics")


def backtest(clean: DataFrame, first: date, path: str, months: int = 12, trees: int = TREES,
             seed: int = SEED) -> None:
    """Fit the model on all months before ``first`` and test it on the ``months`` from then on.

    Writes two tables below ``path``: ``months`` has, for each tested year, month and type, the number
    of rows and the mean actual quantity, prediction and quantity of the same month one year before
    (NULL if there was none); ``metrics`` has the mean squared error and R² over all tested rows.
    The label codes come from all rows, the model only from the earlier ones, so no prediction
    depends on a tested quantity. Without earlier or tested rows, both tables are empty.
    """
    rows = materialize(modelling_rows(clean), "backtest-rows")
    at = F.make_date("year", "month", F.lit(1))
    coded = encode(rows, materialize(label_encoding(rows), "backtest-codes"))
    train = coded.where(at < F.lit(first))
    test = coded.where((at >= F.lit(first)) & (at < F.add_months(F.lit(first), months)))
    if train.isEmpty() or test.isEmpty():
        scored = test.withColumn("prediction", F.lit(0.0)).where(F.lit(False))
    else:
        scored = fit_forest(train, trees, seed).transform(test)
    keys = ["year", "month", "type"]
    scored = materialize(scored.select(*keys, "quantity", "prediction"), "backtest-scores")
    before = (rows.groupBy((F.col("year") + 1).alias("year"), "month", "type")
              .agg(F.avg("quantity").alias("last_year_mean")))
    found = scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("test_rows"),
                                      F.avg("quantity").alias("actual_mean"),
                                      F.avg("prediction").alias("predicted_mean"))
    found.join(before, keys, "left").write.parquet(f"{path}/months")
    regression_metrics(scored).where("test_rows > 0").write.parquet(f"{path}/metrics")


# ---------------------------------------------------------------- jobs over a folder

def label_encoding_job(spark: SparkSession, folder: str) -> DataFrame:
    return label_encoding(clean_facts(spark, folder))


def split_job(spark: SparkSession, folder: str) -> DataFrame:
    return train_test_split(clean_facts(spark, folder))


def scoring_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    return scoring_grid(clean_facts(spark, folder))


def model_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    return ForecastRun(clean_facts(spark, folder)).fit_summary()


def metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return ForecastRun(clean_facts(spark, folder)).metrics()


def sales_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the model, write the forecast and the held-out metrics, and return the forecast."""
    path = job_dir(spark, "sales-forecast")
    ForecastRun(clean_facts(spark, folder)).write(path)
    return spark.read.parquet(f"{path}/forecast")


def backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Test the forecast on the latest twelve months, write it with its metrics, and return it."""
    path = job_dir(spark, "forecast-backtest")
    backtest(clean_facts(spark, folder), date(2023, 10, 1), path)
    return spark.read.parquet(f"{path}/months")


# ---------------------------------------------------------------- the same reports in SQL

def _clean_sql() -> str:
    from dealerlake.plans.market import CLEAN_MARKET_SQL
    return CLEAN_MARKET_SQL


LABEL_ENCODING_SQL = f"""
WITH c AS ({_clean_sql()}),
s AS (SELECT DISTINCT 'region' AS feature, region AS label FROM c WHERE region IS NOT NULL
      UNION SELECT DISTINCT 'type', type FROM c WHERE type IS NOT NULL
      UNION SELECT DISTINCT 'section', section FROM c WHERE section IS NOT NULL)
SELECT feature, label, CAST(row_number() OVER (PARTITION BY feature ORDER BY label) - 1 AS INTEGER) AS code FROM s
"""

SCORING_GRID_SQL = f"""
WITH c AS ({_clean_sql()}),
p AS (SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
      FROM range(DATE '2024-10-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d)),
r AS (SELECT DISTINCT region FROM c WHERE region IS NOT NULL),
ts AS (SELECT DISTINCT type, section FROM c WHERE type IS NOT NULL AND section IS NOT NULL)
SELECT p.year, p.month, r.region, ts.type, ts.section FROM p CROSS JOIN r CROSS JOIN ts
"""
