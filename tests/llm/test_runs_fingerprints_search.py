"""Periodic runs, fingerprints and ranked search against plain versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchpulse.llm import fingerprints, lexical_search, periodic

SCHEMA = "doc_id long, text string"
CLASHES = ["_id", "_text", "_item", "_terms", "n", "terms", "times", "rank", "score", "runs", "collapsed", "fingerprint", "_f", "_k", "first_id"]
ODD = [None, "", "  \n\t ", "word", "word word", "Ä ß x", "a b " * 40_000, "loop the loop " * 9, "\x00 \x1f 'quoted'", "word"]


def odd_documents(spark):
    """Odd texts, one row repeated, with columns whose names the operators use."""
    rows = list(enumerate(ODD))
    return spark.createDataFrame(rows + rows[-1:], SCHEMA).withColumns({c: F.lit("x") for c in CLASHES})


def plain_runs(words, least, times):
    """Each longest stretch of each period; a stretch with a smaller period is that one's."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(least, times * period, 2 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((s, n, p) for (s, n), p in found.items()
                  if not any(q < p and s2 <= s and s + n <= s2 + n2 for (s2, n2), q in found.items()))


def test_runs_match_a_plain_search():
    pick = random.Random(3)
    for _ in range(400):
        words = [pick.randrange(pick.choice([1, 2, 3])) for _ in range(pick.randrange(50))]
        assert periodic.runs(words, 2, 2) == plain_runs(words, 2, 2), words
        text = [b"%d" % w for w in words]
        text += [b"%d" % (i % pick.randrange(1, 12)) for i in range(30)]
        for period in (1, 7, 8, 9, 25):
            block = [b"%d" % pick.randrange(40) for _ in range(period)]
            text += (block * 30)[:pick.choice([23, 24, 3 * period - 1, 3 * period, 70])]
        assert periodic.text_runs(text) == plain_runs(text, 24, 3), text


def test_repeats_are_cut_from_texts(spark):
    docs = spark.createDataFrame([(1, "Once  more: " + "round and round we go " * 6 + "end")], SCHEMA)
    row = periodic.find_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(2, 30, 5)]
    assert row.collapsed == "Once more: round and round we go end"
    found = {r.doc_id: r for r in periodic.find_runs(odd_documents(spark)).collect()}
    assert [tuple(r) for r in found[6].runs] == [(0, 80_000, 2)] and found[6].collapsed == "a b"
    assert found[0].runs == [] and found[0].collapsed == "" and found[7].collapsed == "loop the loop"


def differing(a, b):
    return sum((x ^ y).bit_count() for x, y in zip((v % (1 << 64) for v in a), (v % (1 << 64) for v in b), strict=True))


def test_alike_texts_have_alike_fingerprints(spark):
    pick = random.Random(5)
    words = [f"{pick.randrange(10 ** 6)}" for _ in range(3_000)]
    whole, other = " ".join(words[:400]), " ".join(words[1_000:1_400])
    half = " ".join(words[:200] + words[2_000:2_200])
    row = spark.createDataFrame([(whole, half, other)], "a string, b string, c string").select(
        *(fingerprints.fingerprint(F.col(c)).alias(c) for c in "abc")).select(
        fingerprints.likeness(F.col("a"), F.col("a")).alias("same"), fingerprints.likeness(F.col("a"), F.col("b")).alias("half"),
        fingerprints.likeness(F.col("a"), F.col("c")).alias("other")).first()
    assert row.same == 1 and 0.3 < row.half < 0.7 and row.other < 0.3


@pytest.mark.parametrize("most", [4_096, 20])
def test_first_close_fingerprint_matches_a_plain_search(spark, monkeypatch, most):
    monkeypatch.setattr(fingerprints, "MOST_IN_GROUP", most)
    pick = random.Random(7)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    centres = [[pick.getrandbits(64) for _ in range(4)] for _ in range(4)]
    rows = []
    for i in range(300):
        found = list(pick.choice(centres))
        for _ in range(pick.randrange(9)):
            found[pick.randrange(4)] ^= 1 << pick.randrange(64)
        rows.append((i, list(map(signed, found))))
    pick.shuffle(rows)
    got = {tuple(r.fingerprint): r.first_id for r in fingerprints.first_within(
        spark.createDataFrame([*rows, (None, rows[0][1]), (5, None)], "doc_id long, fingerprint array<long>")).collect()}
    assert got == {tuple(f): min(j for j, g in rows if differing(f, g) <= 7) for _, f in rows}


def test_fingerprints_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = docs.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("p"))
    rows = {r.doc_id: r.p for r in found.collect()}
    assert rows[0] == rows[1] == rows[2] == [0] * 4 and rows[3] == rows[9]
    first = {tuple(r.p): r.first_id for r in fingerprints.first_within(found, column="p").collect()}
    assert first[(0,) * 4] == 0 and first[tuple(rows[9])] == 3
    assert fingerprints.first_within(found.limit(0), column="p").count() == 0


def plain_ranks(items, docs, k):
    split = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    counted = [(i, Counter(split(t))) for i, t in docs]
    texts, length = sum(map(bool, (c for _, c in counted))), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 50 + 50 * c.total() * texts // length
            scores.append((-sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                                for t in set(split(text)) if c[t]), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(out)


def test_ranks_match_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "CELLS_AT_ONCE", 20_000)
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 300)
    pick = random.Random(11)
    word = lambda: pick.choice(["The", "the", "été", "x1"]) if pick.random() < 0.3 else f"w{int(pick.expovariate(0.02))}"
    text = lambda n: pick.choice([" ", ", ", "\n"]).join(word() for _ in range(n))
    docs = [(i, text(pick.choice([0, 3, 20, 90]))) for i in range(700)]
    docs += [(i + 700, docs[i][1]) for i in range(60)]  # ties
    items = [(i, text(12)) for i in range(60)]
    got = lexical_search.rank_documents(spark.createDataFrame(items, "item_id long, text string"),
                                        spark.createDataFrame(docs, SCHEMA).repartition(3), k=7).collect()
    assert sorted(map(tuple, got)) == plain_ranks(items, docs, 7)


def test_ranks_of_odd_rows(spark):
    docs = odd_documents(spark)
    items = docs.withColumn("item_id", F.when(F.col("doc_id") != 4, F.col("doc_id")))
    got = lexical_search.rank_documents(items, docs).collect()
    assert {r.item_id for r in got} == {3, 5, 6, 7, 8, 9}
    assert [r.doc_id for r in got if r.item_id == 3] == [4, 3, 9, 9]
    for a, b in ((items.limit(0), docs), (items, docs.limit(0))):
        assert lexical_search.rank_documents(a, b).count() == 0


def test_no_link_between_fingerprints_is_left_out(spark, monkeypatch):
    """Chains of made-up fingerprints, some repeated, in blocks cut into parts."""
    monkeypatch.setattr(fingerprints, "MOST_IN_GROUP", 16)
    rows = [(i, [0, 0, 0, (1 << (i % 40)) - 1]) for i in range(60)] + [(100 + i, [-1, i, 5, 7]) for i in range(9)]
    apart = lambda a, b: sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(a, b, strict=True))
    got = {tuple(r.fingerprint): r for r in fingerprints.first_within(spark.createDataFrame(rows, "doc_id long, fingerprint array<long>")).collect()}
    for i, f in rows:
        near = [j for j, g in rows if apart(f, g) <= fingerprints.RADIUS]
        r = got[tuple(f)]
        assert (r.first_id, r.links, r.component_id) == (min(near), len(near) - 1, 0 if i < 100 else 100)
