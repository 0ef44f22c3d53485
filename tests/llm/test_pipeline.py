from pyspark.sql import functions as F

import corpus_pipeline
from dealerlake.llm.mixture import mix_sources


def test_stages_keep_clean_documents_and_their_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    first = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001)
        assert after.columns == corpus_pipeline.COLUMNS, name
        docs = after.checkpoint()
    assert 0.8 * first < docs.count() < first
    mixed = corpus_pipeline.mix(spark, docs, sf001)
    assert 0 < mixed.count() <= docs.count() and mixed.columns[-1] == "copies"


def test_stages_take_rows_without_ids_repeated_rows_and_empty_tables(spark, sf001, tmp_path):
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").limit(3)
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    leak = items.first().text
    plain = [(i, f"The wheel loader number {i} stands {'far ' * i}behind the gate", "en", "a", 9)
             for i in range(12)]
    odd = [(None, "No id was ever given to this one", "en", None, None), plain[0], (None, leak, "en", "a", 1),
           (40, None, None, None, None), (41, "", "en", "b", 0), (42, "long words " * 40_000, "en", "b", 1)]
    docs = spark.createDataFrame([(*row, "x") for row in plain + odd],
                                 "doc_id long, text string, lang string, source string, n_chars long, leaks string")

    kept = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path))
    assert kept.count() == docs.count() - 1 and not kept.where(F.col("text") == leak).count()
    mixed = corpus_pipeline.mix(spark, docs, str(tmp_path)).groupBy("doc_id", "source").agg(
        F.count("*").alias("rows"), F.sum("copies").alias("copies")).collect()
    taken = mix_sources(docs).groupBy("doc_id", "source").agg(F.sum("copies").alias("copies")).where("copies > 0")
    assert ({(r.doc_id, r.source): r.copies for r in mixed}
            == {(r.doc_id, r.source): r.copies for r in taken.collect()})
    assert max(r.rows for r in mixed if r.doc_id == 0 or r.doc_id is None) <= 2
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).collect()
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
