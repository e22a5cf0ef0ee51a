"""SimHash fingerprints of whole texts, and a search for close ones.

Each word of a text votes on 256 bits: for a bit that its hash has set, else
against it. A word's votes weigh its length, as short words are common and say
little, and more if it occurs more often. A fingerprint has the bits that won. The
share of bits in which two fingerprints differ gives the angle between the texts.

For the search, a fingerprint is cut into one block more than bits may differ, so two
that are close enough agree on a whole block. Each table holds all fingerprints with
another block moved to the front and sorted by it, so close ones meet in one of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchpulse.llm.common import durable, small
from matchpulse.llm.components import connected
from matchpulse.llm.simhash import _find

BITS, LANES = 256, 4
RADIUS = 7  # eight tables, whose blocks have 32 bits
MOST_IN_GROUP = 4_096
_LANES = np.array([1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def fingerprint_of(text: str | None) -> list[int]:
    """The fingerprint as four signed numbers; zeros for a text without words."""
    counts = Counter((text or "").encode("utf-8", "replace").lower().split())
    if not counts:
        return [0] * LANES
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, counts), np.uint64, len(counts))[:, None] * _LANES
    hashes ^= hashes >> np.uint64(32)
    votes = np.unpackbits(hashes.astype(">u8").view(np.uint8), axis=1)
    # Whole numbers, so that the order of words does not matter.
    weights = np.fromiter((len(word) * n.bit_length() for word, n in counts.items()), np.float64, len(counts))
    return np.packbits(2 * (weights @ votes) > weights.sum()).view(">i8").tolist()


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text as an array of four longs.

    Words are runs of other than ASCII white space, with A-Z in lower case. Equal
    texts have equal fingerprints; null, empty and blank ones have only zeros.
    """
    @F.pandas_udf("array<long>")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t) for t in texts], dtype=object)

    return fingerprints(text)


def as_text(found: Column) -> Column:
    """A fingerprint as 64 hexadecimal digits."""
    return F.lower(F.concat(*(F.lpad(F.hex(found[i]), 16, "0") for i in range(LANES))))


def likeness(a: Column, b: Column) -> Column:
    """How alike two texts are by their fingerprints: 1 for equal ones, about 0 for
    texts without common words (the cosine of the angle between them)."""
    bits = sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(1, LANES)), F.bit_count(a[0].bitwiseXOR(b[0])))
    return F.greatest(F.lit(0.0), F.cos(bits * (np.pi / BITS)))


def first_within(rows: DataFrame, radius: int = RADIUS, id_column: str = "doc_id", column: str = "fingerprint") -> DataFrame:
    """The rows within ``radius`` bits of each fingerprint, its own rows included.

    Returns one row for each distinct fingerprint: ``first_id``, the smallest id among
    them, ``links``, the number of other rows among them, and ``component_id``, the
    smallest id that links lead to. Rows with a null id or fingerprint take no part. A
    block shared by more than ``MOST_IN_GROUP`` fingerprints is cut into parts, and each
    pair of parts is compared in a group of its own.
    """
    width = BITS // (radius + 1)
    distinct = durable(rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_f"))
                       .agg(F.min(id_column).alias("_id"), F.count(id_column).alias("_copies"))
                       .where("_id IS NOT NULL").withColumn("_node", F.monotonically_increasing_id()))
    digits = F.concat(*(F.lpad(F.bin(F.col("_f")[i]), 64, "0") for i in range(LANES)))
    blocks = F.transform(F.sequence(F.lit(0), F.lit(radius)), lambda t: F.xxhash64(t, F.substring(digits, t * width + 1, F.lit(width))))
    keyed = distinct.select("*", F.posexplode(blocks).alias("_t", "_k"))
    # Counts are summed in each task first, so a crowded block does no harm here.
    crowded = keyed.groupBy("_k").agg(F.count("*").alias("_n")).where(F.col("_n") > MOST_IN_GROUP)
    parts = F.coalesce(F.ceil(2 * F.col("_n") / MOST_IN_GROUP), F.lit(1)).cast("int")
    part = F.pmod(F.xxhash64("_id"), parts).cast("int")
    # A part meets itself in one group, where its side is -1, and again beside each other part.
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda o: F.struct(
        F.xxhash64("_k", F.least(o, part), F.greatest(o, part)).alias("_g"), F.when(o == part, -1).otherwise(part).alias("_side")))
    kind = distinct.schema["_id"].dataType.simpleString()
    met = durable(keyed.join(small(crowded), "_k", "left").select("_id", "_f", "_copies", "_node", "_t", F.inline(pairs))
                  .repartition("_g").sortWithinPartitions("_g", "_id")
                  .mapInPandas(lambda batches: _earlier(batches, radius), f"_node long, _to long, _first {kind}, _links long"))
    found = met.groupBy("_node").agg(F.min("_first").alias("_first"), F.sum("_links").alias("_links"))
    roots = connected(met.select(F.col("_node").alias("a"), F.col("_to").alias("b"))).toDF("_node", "_root")
    whole = distinct.join(found, "_node", "left").join(roots, "_node", "left").withColumn("_root", F.coalesce("_root", "_node"))
    names = whole.groupBy("_root").agg(F.min("_id").alias("component_id"))
    return whole.join(names, "_root").select(
        F.col("_f").alias(column), F.least("_id", "_first").alias("first_id"),
        (F.col("_copies") - 1 + F.coalesce("_links", F.lit(0))).alias("links"), "component_id")


def _earlier(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """The close rows within each run of equal ``_g``, which are sorted by id; a run may
    go on in the next batch."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        whole = (rows["_g"] != rows["_g"].iloc[-1]).to_numpy()
        rest = rows[~whole]
        yield _first_close(rows[whole], radius)
    if rest is not None:
        yield _first_close(rest, radius)


def _first_close(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Each row's first close one and number of links, and links that connect all close rows."""
    group, ids, node, copies, block, side = (rows[c].to_numpy() for c in ("_g", "_id", "_node", "_copies", "_t", "_side"))
    lanes = np.array(rows["_f"].tolist(), np.int64).reshape(-1, LANES).view(np.uint64).T
    first, left, step = np.arange(len(rows)), np.arange(len(rows)), 1
    root, links, made = np.arange(len(rows)), np.zeros(len(rows), np.int64), []
    while len(left := left[left >= step]) and len(left := left[group[left] == group[left - step]]):
        close, bits = left, 0
        for lane in lanes:  # most pairs are too far apart after one
            bits = bits + np.bitwise_count(lane[close] ^ lane[close - step]).astype(np.int16)
            close, bits = close[bits <= radius], bits[bits <= radius]
        first[close] = close - step  # farther back means a smaller id
        if len(close):
            # A pair counts only in the first block that both have, and once there.
            same = _first_shared_block(lanes[:, close] ^ lanes[:, close - step], radius) == block[close]
            new = close[same & ((side[close] < 0) | (side[close] != side[close - step]))]
            links[new] += copies[new - step]
            links[new - step] += copies[new]
            for i in close[root[close] != root[close - step]]:
                x, y = _find(root, i), _find(root, i - step)
                if x != y:
                    root[max(x, y)] = min(x, y)
                    made.append((i, i - step))
            while (root != root[root]).any():
                root = root[root]
        step += 1
    found = np.flatnonzero((first != np.arange(len(rows))) | (links > 0))
    ends = np.array(made, np.int64).reshape(-1, 2)
    return pd.DataFrame({"_node": np.r_[node[found], node[ends[:, 0]]], "_to": np.r_[node[found], node[ends[:, 1]]],
                         "_first": np.r_[ids[first[found]], ids[ends[:, 1]]], "_links": np.r_[links[found], np.zeros(len(ends), np.int64)]})


def _first_shared_block(differing: np.ndarray, radius: int) -> np.ndarray:
    """The number of the first block without a differing bit, for each pair."""
    bits = np.unpackbits(np.ascontiguousarray(differing.T, ">u8").view(np.uint8), axis=1)
    width = BITS // (radius + 1)
    return bits[:, :width * (radius + 1)].reshape(len(bits), radius + 1, width).any(axis=2).argmin(axis=1)
