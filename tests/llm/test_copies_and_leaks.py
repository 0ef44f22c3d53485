import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dealerlake.llm import fingerprint as fp
from dealerlake.llm.decontaminate import (Items, alignment_score, find_leaks, word_places,
                                          words_in_order)
from dealerlake.llm.graph import connected_components
from dealerlake.llm.simhash import drop_near_duplicates, near_duplicates, near_links, simhash
from dealerlake.llm.words import word_hashes


def groups(links):
    """Smallest reachable node of each, by following links one at a time."""
    best = {n: n for link in links for n in link}
    for _ in best:
        for a, b in links:
            best[a] = best[b] = min(best[a], best[b])
    return best


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(1, 30)] + [(5, 5)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    want = groups([link for link in links if link[0] != link[1]])
    assert {r.node: r.component for r in found.collect()} == want


def test_simhash_counts_bits_of_shingles():
    text = "One two\tthree four  FIVE six"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (
        "one two three four", "two three four five", "three four five six")]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) >= 2)
    assert simhash(text) == want
    assert simhash("a b") == xxhash.xxh64_intdigest("a b", 42)
    assert simhash(None) == simhash(" \n") == 0


@pytest.mark.parametrize("bits", [1, 2, 3, 4])
def test_near_links_connect_what_all_pairs_connect(spark, bits):
    rng = random.Random(bits)
    values = set()
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(8):
            values.add(value)
            for _ in range(rng.randrange(1, 6)):
                value ^= 1 << rng.randrange(64)
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    pairs = [(a, b) for i, a in enumerate(signed) for b in signed[:i]
             if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= bits]
    links = near_links(spark.createDataFrame([(v,) for v in signed], "fp long"), bits).collect()
    assert groups([(r.a, r.b) for r in links]) == groups(pairs)


def test_near_copies_with_odd_rows(spark):
    words = [f"w{i}" for i in range(600)]
    text, copy = " ".join(words), " ".join(words[:-1])
    rows = spark.createDataFrame(
        [(4, text, 1), (2, copy, 1), (9, "something else entirely is written here", 1), (5, None, 1),
         (6, "", 1), (None, text, 1), (7, text, 1), (7, text, 1), (None, "no id here at all", 1)],
        "doc_id long, text string, component_id int")
    found = [(r.doc_id, r.component_id) for r in near_duplicates(rows).collect()]
    assert sorted(found, key=str) == sorted(
        [(4, 2), (2, 2), (9, 9), (5, 5), (6, 5), (None, 2), (7, 2), (7, 2), (None, None)], key=str)
    kept = drop_near_duplicates(rows)
    assert kept.columns == rows.columns
    assert sorted((r.doc_id or 0 for r in kept.collect())) == [0, 2, 5, 9]
    assert near_duplicates(rows.limit(0)).count() == 0


def test_unrelated_texts_that_share_an_id_both_stay(spark):
    rows = [(1, "the first text is about boats on a lake"), (1, "another one tells how bread is baked"),
            (2, "another one tells how bread is baked")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in kept.collect()) == sorted(rows[:2])


def test_alignment_equals_the_textbook_table():
    rng = random.Random(1)
    for _ in range(30):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(1, 14))] for _ in range(2))
        table = [[0.0] * (len(a) + 1) for _ in range(len(b) + 1)]
        for i, y in enumerate(b, 1):
            for j, x in enumerate(a, 1):
                table[i][j] = max(0, table[i - 1][j - 1] + (1 if x == y else -0.5),
                                  table[i - 1][j] - 0.5, table[i][j - 1] - 0.5)
        assert alignment_score(np.array(a), np.array(b))[0] == max(map(max, table))


def test_leaks_copied_and_edited(spark):
    rng = random.Random(5)
    def words(n):
        return [f"{rng.choice('abcdefgh')}{rng.randrange(10 ** 6)}" for _ in range(n)]
    item, other, fill = words(40), words(30), words(400)
    edited = [w if i % 9 else "changed" for i, w in enumerate(item)]
    docs = [(1, " ".join(fill[:200] + item + fill[200:])), (2, " ".join(fill[:50] + edited)),
            (3, " ".join(fill)), (4, None), (5, ""), (6, ", ".join(other).upper()),
            (6, ", ".join(other).upper()), (8, " ".join(fill + item[:9]))]
    items = [(10, " ".join(item)), (11, " ".join(other)), (12, None), (13, "too short")]
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("x"))
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in find_leaks(docs, items).collect()}
    assert set(found) == {(1, 10), (2, 10), (6, 11)}
    assert find_leaks(docs, items).where("doc_id = 6").count() == 2
    assert found[1, 10] == found[6, 11] == 1 and 0.7 < found[2, 10] < 1
    assert find_leaks(docs, items.limit(0)).count() == find_leaks(docs.limit(0), items).count() == 0


def test_leaks_equal_those_of_aligning_all_pairs(spark):
    rng = random.Random(11)
    common = [f"common{i}" for i in range(12)]

    def words(n):
        return [rng.choice(common) if rng.random() < 0.5 else f"w{rng.randrange(3000)}"
                for _ in range(n)]

    items = [words(rng.randrange(5, 60)) for _ in range(30)]
    docs = [words(rng.randrange(120)) for _ in range(60)]
    for i in range(140):
        copy, step = list(rng.choice(items)), rng.randrange(2, 10)
        if i % 3 == 0:
            copy = [w if k % step else "changed" for k, w in enumerate(copy)]
        elif i % 3 == 1:
            copy = [w for k, x in enumerate(copy) for w in ([x] if k % step else ["put", x])]
        else:
            copy = copy[: len(copy) * rng.randrange(3, 10) // 10]
        docs.append(words(rng.randrange(80)) + copy + words(rng.randrange(80)))
    expected = {}
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            score = alignment_score(np.array(doc, object), np.array(item, object))[0]
            if score >= max(5, len(item) / 2):
                expected[d, i] = score / len(item)
    found = find_leaks(
        spark.createDataFrame([(d, " ".join(doc)) for d, doc in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string"),
        block_words=700)
    assert len(expected) > 100
    assert {(r.doc_id, r.item_id): r.score for r in found.collect()} == pytest.approx(expected)


def test_a_common_phrase_leads_to_no_comparison():
    phrase = "which of the following statements is true about".split()
    items = [word_hashes(" ".join([*phrase, *(f"i{k}x{j}" for j in range(12))])) for k in range(300)]
    known = Items(list(range(300)), items, 0.5, 5, 0.5)
    vocabulary = np.unique(np.concatenate(items))
    often = np.isin(vocabulary, word_hashes(" ".join(phrase)))
    known.choose_seeds(vocabulary, np.where(often, 10_000, 1))
    text = " ".join([*phrase, *(f"d{j}" for j in range(200))])
    assert not list(known.candidates(word_hashes(text)))


def test_edited_copy_is_found_beside_exact_ones(spark):
    item = [f"w{i}" for i in range(40)]
    edited = [w if i % 7 else f"changed{i}" for i, w in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(edited)), (3, " ".join(item))],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(10, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.score for r in find_leaks(docs, items).collect()}
    assert set(found) == {1, 2, 3} and found[1] == found[3] == 1 and 0.7 < found[2] < 0.8


def test_fingerprints_estimate_sets_of_shingles(spark):
    a, b = [f"a{i}" for i in range(3000)], [f"b{i}" for i in range(1000)]
    texts = [(" ".join(a), " ".join(a[:1500])), ("Some short text", "some  SHORT\ntext"),
             (None, ""), ("x y z", None), (" ".join(a), " ".join(b))]
    left, right = fp.fingerprint(F.col("l")), fp.fingerprint(F.col("r"))
    rows = (spark.createDataFrame(texts, "l string, r string")
            .select(left.alias("l"), right.alias("r"))
            .select(fp.resemblance(F.col("l"), F.col("r")).alias("like"),
                    fp.containment(F.col("r"), F.col("l")).alias("inside"),
                    fp.distinct_shingles(F.col("l")).alias("n"), "l")).collect()
    assert abs(rows[0].like - 0.5) < 0.15 and rows[0].inside > 0.75 and abs(rows[0].n - 2996) < 700
    assert (rows[1].like, rows[1].n, len(rows[1].l)) == (1, 1, 1)
    assert (rows[2].like, rows[3].like, rows[4].like) == (1, 0, 0)


def test_merged_fingerprints_equal_that_of_the_whole(spark):
    words = [f"a{i}" for i in range(900)]
    parts = spark.createDataFrame([(" ".join(words[:500]), " ".join(words[496:]), " ".join(words))],
                                  "a string, b string, whole string")
    row = parts.select(fp.merge(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))).alias("m"),
                       fp.fingerprint(F.col("whole")).alias("w")).first()
    assert row.m == row.w


def test_words_in_order_are_counted_as_in_a_full_table():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(1, 20))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                table[i][j] = table[i - 1][j - 1] + 1 if x == y else max(table[i - 1][j], table[i][j - 1])
        assert words_in_order(a, word_places(np.array(b)), len(b)) == table[-1][-1]
