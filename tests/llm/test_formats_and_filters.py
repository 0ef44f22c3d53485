import gzip
import os
import re
import textwrap
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dealerlake.llm import chat, warc
from dealerlake.llm.licenses import MIT, known_licenses, scan_licenses
from dealerlake.llm.mixture import mix_sources, settle
from dealerlake.llm.urls import UrlIndex, judge_urls, write_index

# Made-up turns: some contain the format's own marks, to show that they come back unchanged.
TURNS = [(1, 0, "user", "hi <|end|> <\\|turn|>"), (1, 1, "user", "more<"), (1, 2, "assistant", "a<|b"),
         (1, 3, "assistant", ""), (2, 1, None, None), (2, None, "assistant", "first\\"),
         (None, 5, "<|text|>", "x"), (None, 5, "<|text|>", "x")]


def test_conversations_come_back_with_their_mask(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    made = chat.format_conversations(rows.withColumn("formatted", F.lit(1)))
    read = {r.conv_id: r for r in made.select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.learned_texts(F.col("formatted"), F.col("learned")).alias("learned")).collect()}
    for conv in (1, 2, None):
        own = sorted(((t if t is not None else -1, r or "", x or "") for c, t, r, x in TURNS if c == conv))
        assert [tuple(t) for t in read[conv].turns] == [t[1:] for t in own]
        assert read[conv].learned == [t[2] for t in own if t[1] == "assistant"]
    assert read[1].formatted.count(chat.TURN) == 2
    assert chat.format_conversations(rows.limit(0)).count() == 0


def test_licences_whole_and_notices(spark):
    changed = "Copyright (c) 2021 Somebody\n\n" + MIT.upper().replace("\n", " ").replace("SUBLICENSE", "Sublicence")
    rows = [(1, changed), (2, "intro\nReleased under the MIT licence\nrest"), (3, MIT + "more"),
            (4, None), (5, ""), (6, "All rights reserved")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("license", F.lit("x"))
    found = {r.doc_id: (r.license, r.notices) for r in
             scan_licenses(docs, known_licenses(spark)).collect()}
    reserved = "LicenseRef-all-rights-reserved"
    assert found == {1: ("MIT", ["MIT"]), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []),
                     5: (None, []), 6: (reserved, [reserved])}


def test_full_texts_of_common_licences(spark):
    folder = Path("/usr/share/common-licenses")
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0",
             "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0",
             "CC0-1.0": "CC0-1.0", "BSD": "BSD-3-Clause"}
    texts = {name: (folder / file).read_text() for file, name in names.items()}
    texts["MIT"] = "MIT License\n\nCopyright (c) 2021 Somebody\n" + MIT
    rows = []
    for name, text in texts.items():
        paragraphs = [" ".join(part.split()) for part in re.split(r"\n\s*\n", text)]
        narrow = "\n\n".join(textwrap.fill(part, 60) for part in paragraphs)
        rows += [(name, text), (name, "\n".join(paragraphs)), (name, narrow)]
        if name != "MIT":
            rows.append((name, textwrap.fill(" ".join(paragraphs), 60)))
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    found = [(r.doc_id, r.license) for r in scan_licenses(docs, known_licenses(spark)).collect()]
    assert sorted(found) == sorted((name, name) for name, _ in rows)


def test_every_row_is_judged_for_licences(spark):
    long = "word " * 300_000
    rows = [(None, "All rights reserved"), (None, None), (None, "x"), (1, MIT), (1, MIT), (2, long),
            (3, long + "\nLicensed under CC BY 4.0.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = scan_licenses(docs.withColumn("digest", F.lit(1)), known_licenses(spark))
    assert sorted((r.doc_id or 0, r.license or "", *r.notices) for r in found.collect()) == [
        (0, ""), (0, ""), (0, "LicenseRef-all-rights-reserved", "LicenseRef-all-rights-reserved"),
        (1, "MIT", "MIT"), (1, "MIT", "MIT"), (2, ""), (3, "", "CC-BY-4.0")]
    assert scan_licenses(docs.limit(0), known_licenses(spark)).count() == 0


def test_a_changed_clause_is_another_text(spark):
    text = Path("/usr/share/common-licenses/Apache-2.0").read_text()
    docs = spark.createDataFrame([(1, text.replace("(c) You must retain", "(c) You may drop"))],
                                 "doc_id long, text string")
    assert scan_licenses(docs, known_licenses(spark)).first().license is None


def test_url_rules_and_lists(spark):
    rules = {"org/": "allow", "a.org/x/": "block", "a.org/x/1": "allow"}
    urls = ["http://B.a.ORG/x/2?q=/", "https://a.org/x/15#t", "ftp://xa.org/x/", "http://a.org",
            "http://bad.net/p", "http://notbad.net/", None, "a.org/x/", "http://", "s://h?u://a.org/"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").withColumn("rule", F.lit(1))
    found = [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(rows, rules, ["bad.net/"]).collect()]
    assert found == [
        ("b.a.org", "/x/2", "a.org/x/", "block"), ("a.org", "/x/15", "a.org/x/1", "allow"),
        ("xa.org", "/x/", "org/", "allow"), ("a.org", "", None, "allow"),
        ("bad.net", "/p", None, "block"), ("notbad.net", "/", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("h", "", None, "allow")]


def test_texts_that_share_a_key_are_told_apart(monkeypatch, tmp_path):
    monkeypatch.setattr("dealerlake.llm.urls.xxhash.xxh64_intdigest", lambda text: 7)
    write_index({"a.org/": "block", "b.org/": "allow"}, [], str(tmp_path), "i")
    assert UrlIndex(str(tmp_path), "i").find(["b.org/", "c.org/", "a.org/"]).tolist() == [1, 0, 2]


def test_settling_keeps_both_sums():
    chances, sizes = [0.3, 0.8, 0.5, 0.41] * 50, [float(i % 17 * 10) for i in range(200)]
    done = settle(chances, sizes, 1, land=False)
    assert sum(0 < p < 1 for p in done) <= 2
    assert sum(done) == pytest.approx(sum(chances), abs=1e-5)
    assert sum(p * s for p, s in zip(done, sizes)) == pytest.approx(
        sum(p * s for p, s in zip(chances, sizes)), abs=1e-3)


def test_mix_reaches_targets_and_repeats_itself(spark):
    rows = [(i, " ".join(["w"] * (i % 40)), source) for source, n in (("a", 300), ("b", 900), (None, 600))
            for i in range(n)] + [(None, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs, block=100).toPandas()
    assert len(found) == len(rows) and (found["copies"] <= 3).all()
    total = found["size"].sum()
    sizes = {s: found.loc[found.source.fillna("") == s, "size"].sum() for s in ("a", "b", "")}
    # Source a stops at three times its size; b and the unnamed one share the rest 2 to 1.
    rest = total - 3 * sizes["a"]
    want = {"a": 3 * sizes["a"], "b": rest * 2 / 3, "": rest / 3}
    for source, rows in found.groupby(found.source.fillna("")):
        assert rows["target"].iloc[0] == pytest.approx(want[source])
        assert abs(rows["taken"].sum() - want[source]) <= 40
    again = mix_sources(docs.repartition(7), block=100).toPandas()
    key = ["source", "doc_id", "size", "copies"]
    assert found[key].fillna(-1).astype(str).value_counts().equals(
        again[key].fillna(-1).astype(str).value_counts())
    assert mix_sources(docs.limit(0)).count() == 0


def test_archives_come_back_with_revisits(spark, scratch_dir):
    long = "ä\r\n\r\n" * 300
    pages = [(1, "http://a/\n1", long), (2, None, long), (3, "u", "short"), (4, "u", "short"),
             (5, "u", None), (6, "u", "WARC/1.1\r\nno record\r\n\r\n" * 50)]
    path = os.path.join(scratch_dir, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(rows) == 6 and all(r.problem is None for r in rows.values())
    first = rows["<urn:page:1>"]
    assert (first.record_type, first.refers_to, first.payload_bytes) == (
        "revisit", "<urn:page:2>", len(long.encode()))
    for page, _, html in pages[1:]:
        assert bytes(rows[f"<urn:page:{page}>"].payload).decode() == (html or "")


def test_archives_are_compressed_record_by_record(spark, scratch_dir):
    pages = [(i, "http://a/", f"<p>{i}</p>" + "text " * 2000) for i in range(20)]
    path = os.path.join(scratch_dir, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    files = [file.read_bytes() for file in Path(path).glob("part-*")]
    assert sum(map(len, files)) < 20_000
    plain = b"".join(gzip.decompress(data) for data in files)
    assert [r["record_type"] for r in warc.read_records(plain)] == ["response"] * 20
    places = [(r.file, r.offset) for r in warc.read_archives(spark, path).collect()]
    assert len(set(places)) == 20


def record(name, payload):
    return (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: {name}\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_damaged_archives_are_salvaged(pack):
    # Deliberately corrupted: the second record is cut short and noise follows.
    parts = [pack(record(name, name.encode() * 50)) for name in "abcd"]
    data = parts[0] + parts[1][:-30] + b"\x1f\x8b\x08noise" + parts[2] + parts[3][:40]
    rows = list(warc.read_records(data))
    assert [r.get("record_id") or r["record_type"] for r in rows] == ["a", "gap", "c", "gap"]
    assert sum(r["length"] for r in rows) == len(data)
    assert rows[1]["offset"] == len(parts[0]) and rows[1]["problem"]
    assert list(warc.read_records(b"")) == []


def test_small_sources_come_near_their_targets(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    sources = mix_sources(docs).groupBy("source").agg(
        F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert all(abs(s.taken - s.target) <= 0.05 * s.target for s in sources)
