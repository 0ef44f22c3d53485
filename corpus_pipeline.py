"""From raw documents to a training mix: language, near-copies, benchmark leaks, secrets, mixing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.decontaminate import mark_leaks
from dealerlake.llm.language import UNKNOWN, identify_language, learn_languages
from dealerlake.llm.mixture import take_mix
from dealerlake.llm.secrets import redact_secrets
from dealerlake.llm.simhash import drop_near_duplicates
from dealerlake.session import job_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents without text in a known language, and correct the language of others.

    Each row is judged by its own text, whether its id is missing or repeated.
    """
    found = identify_language(docs.select(*COLUMNS), learn_languages(docs))
    return (found.where((F.col("language.lang_pred") != UNKNOWN) & (F.col("language.score") > 0))
            .withColumn("lang", F.col("language.lang_pred")).select(*COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item.

    Each row is judged by its own text, whether its id is missing or repeated.
    """
    marked = mark_leaks(docs.select(*COLUMNS), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.where(F.size("leaks") == 0).select(*COLUMNS)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords and keys in the texts by a mark."""
    return (redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))
            .select(*COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with how many ``copies`` of each.

    Rows without an id and repeated rows take part one by one.
    """
    return take_mix(docs.select(*COLUMNS))


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", hide_secrets),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a table folder; each stage's result is written once."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = job_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
