"""Near-duplicate groups by SimHash fingerprints and pivot distance tables.

Fingerprints that differ in at most ``d`` of 64 bits agree on all bits of some
``b - d`` of ``b`` blocks, so they meet under at least one of the keys made of
``b - d`` blocks. Within a key, a table holds the distances of each fingerprint
to fixed reference fingerprints (pivots). Two fingerprints within ``d`` bits
have distances to each pivot that differ by ``d`` at most. Pairs with a larger
difference are discarded and only the rest is compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchpulse.llm.common import durable, small
from matchpulse.llm.components import connected

# Fixed reference fingerprints: hashes of the numbers from 0.
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i), 42) for i in range(12)], np.uint64)
MOST_IN_GROUP = 4_096
WORDS_AT_ONCE = 200_000


def fingerprint(text: str | None, shingle: int) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's
    ``shingle``-word sequences; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    n, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for start in range(0, n, WORDS_AT_ONCE):
        part = words[start:min(start + WORDS_AT_ONCE, n) + size - 1]
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in
                           map(b" ".join, zip(*(part[i:] for i in range(size)), strict=False))], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 3,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's fingerprint and group of near duplicates.

    Words are runs of other than ASCII white space, with A-Z in lower case.
    Rows are linked if their fingerprints differ in ``max_bits`` bits or fewer;
    groups are the connected components. Returns the id, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest id of the group, one
    row for each input row. Null, empty and blank texts have fingerprint 0 and
    are linked like any other. Other columns are not read.
    """
    return _grouped(documents, shingle, max_bits, id_column, text_column).select(
        F.col("_id").alias(id_column), F.lower(F.lpad(F.hex("_f"), 16, "0")).alias("fingerprint"), "component_id")


def _grouped(documents: DataFrame, shingle: int, max_bits: int, id_column: str, text_column: str) -> DataFrame:
    """``_id``, ``_hash`` (of the text), ``_f`` (fingerprint), ``_root`` (which
    tells groups apart) and ``component_id`` of each row."""
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    text = F.col(text_column)
    rows = durable(documents.select(F.col(id_column).alias("_id"), F.xxhash64(text).alias("_hash"), fingerprints(text).alias("_f")))
    distinct = rows.groupBy("_f").agg(F.min("_id").alias("_first"))
    roots = connected(links(distinct.select("_f"), max_bits)).toDF("_f", "_root")
    groups = distinct.join(roots, "_f", "left").withColumn("_root", F.coalesce("_root", "_f"))
    names = groups.groupBy("_root").agg(F.min("_first").alias("component_id"))
    return rows.join(groups.join(names, "_root").select("_f", "_root", "component_id"), "_f")


def one_of_each(documents: DataFrame, shingle: int = 3, max_bits: int = 3, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """``documents`` without near duplicates: of each group the row with the
    smallest id stays (of several texts with that id, one), and repeated rows
    become one. Null ids stay only if all
    ids of a group are null."""
    copies = (_grouped(documents, shingle, max_bits, id_column, text_column)
              .groupBy("_root", "_id", "_hash").agg(F.count("*").alias("n")))
    first = F.min(F.struct(F.col("_id").isNull().alias("no_id"), "_id", "_hash", "n"))
    kept = durable(copies.groupBy("_root").agg(first.alias("k")).select("k._id", "k._hash", "k.n"))
    same = [F.col(f"d.{id_column}").eqNullSafe(F.col("k._id")), F.xxhash64(f"d.{text_column}") == F.col("k._hash")]
    chosen = lambda which: documents.alias("d").join(kept.where(which).alias("k"), same, "left_semi")
    if kept.where("n > 1").isEmpty():
        return chosen("n = 1")
    return chosen("n = 1").unionByName(chosen("n > 1").dropDuplicates([id_column, text_column]))


def links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` bits.

    ``fingerprints`` has one column of distinct values. Each key with several
    fingerprints yields a spanning forest, never all of its pairs. A key with
    more than ``MOST_IN_GROUP`` is cut into parts, and each pair of parts is
    compared in a group of its own.
    """
    blocks = max_bits + 3
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
             for chosen in combinations(range(blocks), blocks - max_bits)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    f = F.col(fingerprints.columns[0])
    keyed = durable(fingerprints).select(f.alias("_f"), F.explode(F.array(*(
        F.struct(F.lit(i).alias("t"), f.bitwiseAND(F.lit(signed(m))).alias("k")) for i, m in enumerate(masks)))).alias("_k"))
    keyed = keyed.select("_f", "_k.t", "_k.k")
    # Counted before they meet, so that a crowded key is never in one task.
    crowded = durable(keyed.groupBy("t", "k").agg(F.count("*").alias("n")).where(F.col("n") > MOST_IN_GROUP))
    met = keyed.join(small(crowded), ["t", "k"], "left")
    parts = F.ceil(2 * F.col("n") / MOST_IN_GROUP).cast("int")
    part = F.pmod(F.xxhash64("_f"), parts).cast("int")
    pairs = F.when(F.col("n").isNull(), F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(F.sequence(F.lit(0), parts - 1), lambda o: F.struct(F.least(o, part).alias("i"), F.greatest(o, part).alias("j"))))
    group = F.xxhash64("t", "k", "_p.i", "_p.j")
    return (met.withColumn("_p", F.explode(pairs)).select("_f", group.alias("_g"))
            .repartition("_g").sortWithinPartitions("_g")
            .mapInPandas(lambda batches: _forests(batches, max_bits), "a long, b long").distinct())


def _forests(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links within each run of equal ``_g``; a run may go on in the next batch."""
    rest = pd.DataFrame({"_f": np.empty(0, np.int64), "_g": np.empty(0, np.int64)})
    for batch in batches:
        rows = pd.concat([rest, batch], ignore_index=True)
        whole = (rows["_g"] != rows["_g"].iloc[-1]).to_numpy()
        rest = rows[~whole]
        yield _forest(rows[whole], max_bits)
    yield _forest(rest, max_bits)


def _forest(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    f, group = rows["_f"].to_numpy(np.int64).view(np.uint64), rows["_g"].to_numpy()
    table = np.bitwise_count(f[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    last = np.flatnonzero(np.r_[group[1:] != group[:-1], True][:len(f)])
    end = last[np.searchsorted(last, np.arange(len(f)))]
    root, made = np.arange(len(f)), []
    left, step = np.arange(len(f)), 1
    while len(left := left[left + step <= end[left]]):  # pairs of the same run that stand this far apart
        a = left[root[left] != root[left + step]]
        for pivot in range(len(PIVOTS)):
            a = a[np.abs(table[a, pivot] - table[a + step, pivot]) <= max_bits]
        a = a[np.bitwise_count(f[a] ^ f[a + step]) <= max_bits]
        for i in a:
            x, y = _find(root, i), _find(root, i + step)
            if x != y:
                root[max(x, y)] = min(x, y)
                made.append((i, i + step))
        if len(a):
            while (root != root[root]).any():
                root = root[root]
        step += 1
    ends = np.array(made, np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": f[ends[:, 0]].view(np.int64), "b": f[ends[:, 1]].view(np.int64)})


def _find(root: np.ndarray, i: int) -> int:
    while root[i] != i:
        i = root[i]
    return i
