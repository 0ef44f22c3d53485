"""Merkle proofs, token counts and importance draws against plain Python versions of them."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dealerlake.llm import manifest, resample, tokens

SCHEMA = "doc_id long, text string, lang string, row string, pos long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_rows(n=90):
    rng = random.Random(5)
    words = ["axle", "Boom", "bucket", "żuraw", "x1", "des", "tiến", "\t", "--", "\n"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(n)]
    rows = [(i, text, [None, "", "pl", "en", "en"][i % 5], "mine", 1) for i, text in enumerate(texts)]
    return [*rows, rows[3], (None, None, "en", None, None), (None, "", None, None, None),
            (7, "long " * 30_000, "pl", "mine", 1)]


def proofs_by_hand(nodes, arity):
    """The root of a list of digests, and for each the digests around its way to the root."""
    ways, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, place in zip(ways, places):
            first = place - place % arity
            way.append(("".join(nodes[first:place]), "".join(nodes[place + 1: first + arity])))
        places = [p // arity for p in places]
        nodes = [sha("".join(nodes[i: i + arity])) for i in range(0, len(nodes), arity)]
    return nodes[0], ways


@pytest.mark.parametrize("arity, levels", [(2, 2), (3, 1), (2, 6)])
def test_proofs_equal_those_of_a_tree_in_memory(spark, scratch_dir, arity, levels):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    leaf = manifest.row_digest([F.col("doc_id"), F.col("text")])
    got = manifest.prove_rows(docs.withColumn("leaf", leaf).drop("text"), f"{scratch_dir}/m",
                              ["doc_id"], "lang", arity=arity, levels=levels)
    assert got.columns == ["doc_id", "lang", "row", "pos", "leaf", "siblings", "subroot", "root"]
    got = got.select("*", manifest.fold(F.col("leaf"), F.col("siblings")).alias("folded")).collect()

    def digest(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:2]))

    parts = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, digest(r))):
        parts.setdefault(row[2], []).append(digest(row))
    names = sorted(parts, key=lambda name: (name is not None, name or ""))
    trees = [proofs_by_hand(parts[name], arity) for name in names]
    root, above = proofs_by_hand([top for top, _ in trees], arity)
    expected = Counter((leaf, top, root, tuple(way + up)) for name, (top, ways), up in
                       zip(names, trees, above) for leaf, way in zip(parts[name], ways))
    assert Counter((r.leaf, r.subroot, r.root, tuple(map(tuple, r.siblings))) for r in got) == expected
    assert all(r.folded == root for r in got)


def test_a_changed_row_no_longer_leads_to_the_root(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "doc_id long, text string")
    rows = docs.select("doc_id", F.lit("all").alias("part"),
                       manifest.row_digest([F.col("text")]).alias("leaf"))
    got = manifest.prove_rows(rows, f"{scratch_dir}/m", ["doc_id"], "part")
    other = manifest.row_digest([F.lit("c")])
    assert not got.where(manifest.fold(other, F.col("siblings")) == F.col("root")).count()


def test_a_table_without_rows_has_no_proofs_tokens_or_draw(spark, scratch_dir):
    none = spark.createDataFrame([], SCHEMA)
    leaves = none.withColumn("leaf", F.col("text"))
    assert manifest.prove_rows(leaves, f"{scratch_dir}/m", ["doc_id"], "lang").count() == 0
    assert tokens.count_prefixes(none, model_file()).count() == 0
    assert resample.resample(none, none).count() == 0


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_each_prefix_has_as_many_tokens_as_the_library_gives(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_file())
    counter = tokens.load_counter(model_file())
    rng = random.Random(3)
    signs = "   abcdething129.,\n\t▁éüß日本語😀ﬁ<s></s>=_-(){}"
    texts = ["".join(rng.choices(signs, k=rng.randrange(50))) for _ in range(400)]
    texts += [" " * n + "the" for n in range(40)] + ["<s> </s> <unk>", "", "internationalization"]
    for text in texts:
        exact = [len(library.encode(text[:k])) for k in range(1, len(text) + 1)]
        assert counter.prefixes(text).tolist() == exact, text

    rows = [row for row in made_up_rows()]
    got = tokens.count_prefixes(spark.createDataFrame(rows, SCHEMA), model_file()).select(
        "text", tokens.token_count(F.col("prefix_tokens")).alias("n")).collect()
    assert len(got) == len(rows)
    assert all(r.n == len(library.encode(r.text or "")) for r in got)


def test_truncation_keeps_the_longest_beginning_within_the_budget(spark):
    text = "Internationalisation of the wheel loaders, "
    rows = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    counted = tokens.count_prefixes(rows, model_file())
    counts = tokens.load_counter(model_file()).prefixes(text).tolist()
    for budget in (0, 1, 3, 7, 1000):
        got = counted.select(tokens.truncate(F.col("text"), F.col("prefix_tokens"), budget)).collect()
        size = max([k + 1 for k, n in enumerate(counts) if n <= budget], default=0)
        assert [r[0] for r in got] == [text[:size], None, ""]
    part = counted.select(tokens.token_count(F.col("prefix_tokens"), 5)).collect()
    assert [r[0] for r in part] == [counts[4], 0, 0]


def test_other_models_are_refused(tmp_path):
    file = tmp_path / "other.model"
    file.write_bytes(b"")
    with pytest.raises(ValueError):
        tokens.load_counter(str(file))


@pytest.mark.parametrize("length", [1, 3])
def test_draw_equals_one_by_hand(spark, length):
    rows, target = made_up_rows(), [("axle x1 axle",), (None,), ("Boom bucket",)]
    got = resample.resample(spark.createDataFrame(rows, SCHEMA),
                            spark.createDataFrame(target, "text string"), percent=25, least_words=5,
                            length=length, buckets=50, seed=9).collect()

    def features(text):
        text = "".join(c.lower() if c < "\x7f" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        runs = [" ".join(words[i: i + n]) for n in range(1, length + 1)
                for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % 50 for run in runs]

    docs = [(row[0], *features(row[1])) for row in rows]
    raw = Counter(b for _, _, found in docs for b in found)
    wanted = Counter(b for text, in target for b in features(text)[1])
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * (raw.total() + 50)
                                        / ((raw[b] + 1) * (wanted.total() + 50)))) for b in range(50)]
    expected = []
    for doc, n_words, found in docs:
        number = int(sha(f"9:{'' if doc is None else doc}")[:8], 16)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        score = weight + math.floor(-1000 * math.log(-math.log((number + 0.5) / 2**32)))
        expected.append([doc, len(found), weight, score, None, n_words])
    ready = [row for row in expected if row[5] >= 5]
    ready.sort(key=lambda row: (-row[3], row[0] is not None, row[0] or 0))
    for place, row in enumerate(ready[: len(ready) * 25 // 100]):
        row[4] = place + 1
    # The repeated row is drawn as often as it occurs, in any order.
    assert Counter(map(tuple, got)) == Counter(tuple(row[:5]) for row in expected)
