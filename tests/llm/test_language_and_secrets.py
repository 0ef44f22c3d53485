import re

from pyspark.sql import functions as F

from dealerlake.llm.language import held_out, identify_language, learn_languages
from dealerlake.llm.secrets import ALLOWED, find_secrets, looks_random, redact_secrets, scan_secrets

ENGLISH = "the weather was with them when they thought of the other thing that she had there "
GERMAN = "die schwierigkeit ist nicht einfach und wird durch das wetter noch schlechter gemacht "
RUSSIAN = "погода сегодня хорошая и мы пошли гулять в парк вместе с друзьями "
# Keys and passwords below are made up for these tests.
KEY = "AKIA" + "Q7XW2MZP4LRT8VNB"
TOKEN = "gT7pQ2xLw9ZrB4nVk8Yd3MhS6"


def test_mixed_text_gets_spans_and_odd_rows_are_unknown(spark):
    texts = [(i, t * 4, lang) for i, (t, lang) in enumerate(
        [(ENGLISH, "en"), (GERMAN, "de"), (RUSSIAN, "ru")] * 3)]
    model = learn_languages(spark.createDataFrame(texts, "id long, text string, lang string"))
    assert model.languages == ["de", "en", "ru"]
    mixed = ENGLISH * 3 + GERMAN * 2
    rows = spark.createDataFrame(
        [(1, mixed, "x"), (2, None, "x"), (3, "", "x"), (4, "12 !! 34", "x"), (5, RUSSIAN, "x"),
         (5, RUSSIAN, "x"), (6, "ελληνικά", "x"), (7, ENGLISH * 20000, "x")],
        "id long, text string, language string")
    found = [r.language for r in identify_language(rows, model).orderBy("id").collect()]
    spans = found[0].spans
    assert [s.lang for s in spans] == ["en", "de"] and found[0].lang_pred == "en"
    assert abs(spans[1].start - 3 * len(ENGLISH)) < 12 and spans[0].start == 0
    assert 0.5 < found[0].score < 1
    assert [(f.lang_pred, f.score) for f in found[1:4]] == [("und", 0.0)] * 3
    assert [f.lang_pred for f in found[4:6]] == ["ru", "ru"]
    assert found[6].lang_pred in model.languages and found[6].score == 0
    assert found[7].lang_pred == "en"


def test_model_without_rows_knows_no_language(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    model = learn_languages(empty)
    rows = spark.createDataFrame([(ENGLISH,)], "text string")
    assert identify_language(rows, model).first().language.lang_pred == "und"
    assert identify_language(empty, model).count() == 0


def test_languages_of_unseen_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = learn_languages(docs.where(~held_out()))
    rows = identify_language(docs.where(held_out() & F.col("lang").isNotNull()), model)
    right = rows.agg(F.avg((F.col("lang") == F.col("language.lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def spans(text):
    return [(text[a:b], kind) for a, kind, b in find_secrets(text, [re.compile(p) for p in ALLOWED])]


def test_forms_of_secrets():
    assert spans('PassWord = "abcd1234"') == [('PassWord = "abcd1234', 0)]
    assert spans("password: short") == []
    # A match that is too short still uses up its characters.
    assert spans('password="secret:abcdefgh1') == []
    assert spans(f"x{KEY} AKIAQ7") == [(KEY, 1)]
    assert spans("f" * 31) == [] and spans("f" * 32 + "g") == [("f" * 32, 2)]
    assert spans("pa\u017f\u017fword=abcd12345") == []
    assert find_secrets(None, []) == []


def test_random_strings_and_harmless_ones():
    assert spans(f"use {TOKEN} now") == [(TOKEN, 3)]
    for harmless in ("internationalisation-and-localisation", "2024-01-02/report_final_version_12",
                     "123e4567-e89b-12d3-a456-426614174000", "abcdefghijklmnopqrstuvwxyz0123456789"):
        assert spans(harmless) == []


def test_secrets_joined_to_other_strings():
    assert spans(f"{KEY}/{TOKEN}") == [(KEY, 1), (f"/{TOKEN}", 3)]
    assert spans(f"{TOKEN}/{KEY}") == [(f"{TOKEN}/", 3), (KEY, 1)]
    assert spans(f"my-sample_key={TOKEN}") == [(f"_key={TOKEN}", 3)]
    assert spans(f"{TOKEN}-example") == [(f"{TOKEN}-", 3)]
    for harmless in (f"{TOKEN}EXAMPLEKEY", "sample_123e4567-e89b-12d3-a456-426614174000",
                     "abcdefab-e89b-12d3-a456-426614174000", "abcdefghijklmnopqrstuvwxyz-0123456789"):
        assert spans(harmless) == []


def test_sliding_entropy_equals_entropy_of_each_window():
    import math
    text = "aaaabbbbccccddddeeeeffff0123456789ghijklmnop"
    best = max(-sum(w.count(c) / 20 * math.log2(w.count(c) / 20) for c in set(w))
               for w in (text[i:i + 20] for i in range(len(text) - 19)))
    assert looks_random(text, best - 1e-6) and not looks_random(text, best + 1e-6)


def test_scan_and_redact_tables(spark):
    rows = spark.createDataFrame([(1, f"a {KEY}\nb", "s"), (2, None, "s"), (3, "", "s")],
                                 "id long, text string, secrets string")
    found = {r.id: r.secrets for r in scan_secrets(rows).collect()}
    assert [(s.kind, s.start, s.end) for s in found[1]] == [("access", 2, 22)]
    assert found[2] == found[3] == []
    assert [r.text for r in redact_secrets(rows).orderBy("id").collect()] == [
        "a [SECRET]\nb", None, ""]
