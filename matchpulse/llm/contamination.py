"""Documents that contain items of a benchmark.

Texts are compared by their five-word shingles, and items of fewer words by
sequences of their own length. Short items are searched in
long documents, so what counts is containment: the share of an item's shingles
that a document has. Items are partitioned by size. An item's sketch is its
smallest shingle hashes, as many as its partition needs for at least one of them
to occur in every document with the containment asked for. Documents with a
sketched hash are candidates, and all shingles of these are then compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchpulse.llm.common import durable, small

SHINGLE = 5
MOST_HASHES = 2_000_000  # of eight bytes each, sent to every task


def _shingled(texts: DataFrame, text: str, sizes: list[int] | None = None) -> DataFrame:
    """``texts`` with the hash of each word sequence of the given sizes instead of
    the text, in a row of its own. Without ``sizes``, a text of fewer than five
    words is one sequence. Words are runs of letters and digits, in lower case."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    after = lambda i, k: F.get(F.col("_words"), i + k)
    own = F.least(F.size("_words"), F.lit(SHINGLE))
    wanted = lambda n: F.lit(True) if sizes else own == n
    hashed = lambda n: F.transform("_words", lambda w, i: F.when(
        after(i, n - 1).isNotNull() & wanted(n), F.xxhash64(w, *(after(i, k) for k in range(1, n)))))
    starts = [hashed(n) for n in sizes or range(1, SHINGLE + 1)]
    return (texts.withColumn("_words", words)
            .select(*(c for c in texts.columns if c != text), F.explode(F.concat(*starts) if len(starts) > 1 else starts[0]).alias("_h"))
            .where("_h IS NOT NULL"))


def _short_sizes(items: DataFrame, text: str) -> list[int]:
    """The numbers of words, below five, that some items have."""
    words = F.size(F.array_remove(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), ""))
    return sorted(r[0] for r in items.select(words.alias("n")).where(F.col("n").between(1, SHINGLE - 1)).distinct().collect())


def contaminated(documents: DataFrame, items: DataFrame, containment: float = 0.8, id_column: str = "doc_id",
                 item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns the document's id, ``_hash`` (of its text, to tell rows that share
    an id), the item's id and ``containment``, the share of the item's distinct
    shingles found in the document, for shares of ``containment`` or more.
    An item of fewer than five words is one shingle of its own length and is found
    wherever its words stand in a row. Texts without words match nothing. Other
    columns are not read.
    """
    rows = documents.select(F.col(id_column).alias("_id"), F.xxhash64(text_column).alias("_hash"), F.col(text_column).alias("_text"))
    parts = _shingled(items.select(F.col(item_column).alias("_item"), F.col(text_column).alias("_text")), "_text").distinct()
    sizes = [*_short_sizes(items, text_column), SHINGLE]
    whole = Window.partitionBy("_item")
    parts = durable(parts.withColumn("_n", F.count("*").over(whole)).withColumn("_rank", F.row_number().over(whole.orderBy("_h"))))
    # Of an item's n shingles, (1 - containment) n can be missing. A partition
    # holds the sizes from a power of two up to the next and uses its largest.
    largest = F.pow(F.lit(2), F.floor(F.log2("_n")) + 1) - 1
    sketch = parts.where(F.col("_rank") <= F.floor(largest * (1 - containment) + 1e-9) + 1).select("_h").distinct()
    candidates = durable(_shingled(rows, "_text", sizes).join(small(sketch, MOST_HASHES), "_h").select("_id", "_hash").distinct())
    same = [F.col("d._id").eqNullSafe(F.col("c._id")), F.col("d._hash") == F.col("c._hash")]
    checked = rows.alias("d").join(small(candidates).alias("c"), same, "left_semi")
    return (_shingled(checked, "_text", sizes).join(small(parts.select("_item", "_h", "_n")), "_h")
            .groupBy("_id", "_hash", "_item", "_n").agg(F.countDistinct("_h").alias("_found"))
            .withColumn("containment", F.col("_found") / F.col("_n")).where(F.col("containment") >= containment)
            .select(F.col("_id").alias(id_column), "_hash", F.col("_item").alias(item_column), "containment"))


def without_contaminated(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` that contain no item."""
    found = durable(contaminated(documents, items, id_column=id_column, text_column=text_column)
                    .select(F.col(id_column).alias("_id"), "_hash").distinct())
    same = [F.col(f"d.{id_column}").eqNullSafe(F.col("f._id")), F.xxhash64(f"d.{text_column}") == F.col("f._hash")]
    return documents.alias("d").join(small(found).alias("f"), same, "left_anti")
