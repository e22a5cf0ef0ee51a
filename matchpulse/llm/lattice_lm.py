"""Scores of texts under word and subword unigram models.

The subword model takes its pieces from an existing vocabulary file and their
probabilities from the training texts. All ways to cut a text into pieces count:
a forward recursion in log space adds up their probabilities. No piece spans a
space, so the recursion runs once for each distinct word of the collection and
a document's log probability is a sum over its words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchpulse.llm.common import durable

# Words with at least this share of all tokens go to every task; there can be
# no more than the inverse of it.
FREQUENT = 1_000_000
WORDS_AT_ONCE = 300_000
SPACE = "▁"  # stands for the space before a word in the vocabulary
_SUMS = ["n_tokens", "n_known", "base_score", "score"]


def count_words(text: str | None) -> Counter:
    """Words are runs of other than ASCII white space, A-Z in lower case."""
    return Counter((text or "").encode("utf-8", "replace").lower().split())


def marginal(word: str, pieces: dict[str, float | None], byte: list[float]) -> float:
    """Log probability of ``word``, summed over all its segmentations.

    ``pieces`` has the log probability of each piece, and None for a text that
    only begins a piece. A character that is no piece counts as its bytes.
    """
    text = SPACE + word
    reached: list[float | None] = [0.0, *[None] * len(text)]
    for start, so_far in enumerate(reached[:-1]):
        so_far = reached[start]
        if so_far is None:
            continue
        end = start + 1
        if pieces.get(text[start:end]) is None:
            p = sum(byte[b] for b in text[start].encode("utf-8", "replace"))
            reached[end] = _add(reached[end], so_far + p)
        while end <= len(text) and (piece := text[start:end]) in pieces:
            p = pieces[piece]
            if p is not None:
                reached[end] = _add(reached[end], so_far + p)
            end += 1
    return reached[-1]


def _add(a: float | None, b: float) -> float:
    if a is None:
        return b
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def score_texts(documents: DataFrame, training: Column, vocabulary: str, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Log10 probabilities of each text under both models.

    The models learn from the rows where ``training`` holds. ``vocabulary`` is
    the path of a SentencePiece model file on the driver. Tokens are a text's
    words and one end. ``base_score`` sums log10((c + 0.5) / (N + 0.5 (V + 1)))
    over the tokens, with a token's count c, all N and V distinct training
    tokens; ``score`` is the log10 probability by the subword model. Returns
    the id, ``n_tokens``, ``n_known`` (tokens with c > 0), ``train_tokens`` (N),
    ``base_score`` and ``score``. Null and empty texts are only an end. Rows
    equal in id and text are returned once. Other columns are not read.
    """
    with open(vocabulary, "rb") as file:
        model = file.read()
    rows = documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"),
                            F.coalesce(training, F.lit(False)).alias("_train"))
    words = durable(rows.select("_text", "_train").mapInPandas(_word_counts, "word binary, n long, c long")
                    .groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c")))
    total, tokens, distinct = words.agg(F.sum("n"), F.sum("c"), F.count_if(F.col("c") > 0)).first()
    total, tokens = total or 0, tokens or 0
    ends = rows.where("_train").count()
    known = tokens + ends
    below = known + 0.5 * (distinct + bool(ends) + 1)
    pieces, byte, end = _pieces(words, model, ends)

    @F.pandas_udf("double")
    def subword(batch: pd.Series) -> pd.Series:
        return pd.Series([marginal(w.decode("utf-8", "replace"), pieces, byte) for w in batch], dtype=float)

    scored = durable(words.withColumn("subword", subword("word")))
    frequent = {bytes(r[0]): (r[1], r[2]) for r in
                scored.where(F.col("n") * FREQUENT >= total).select("word", "c", "subword").toLocalIterator()}
    shared = documents.sparkSession.sparkContext.broadcast(frequent)
    id_type = rows.schema["_id"].dataType.simpleString()
    # The tokens of frequent words are summed where the text is; the rest of a
    # text's words look up their scores in a join.
    parts = rows.select("_id", "_text", F.xxhash64("_text").alias("_hash")).mapInPandas(
        lambda batches: _parts(batches, shared.value, below),
        f"_id {id_type}, _hash long, word binary, n long, copies long, n_known long, base_score double, score double")
    n, c = F.col("n"), F.coalesce("c", F.lit(0))
    rare = F.col("copies") == 0
    sums = (parts.join(scored.select("word", "c", "subword"), "word", "left")
            .groupBy("_id", "_hash").agg(
                F.sum("copies").alias("copies"), F.sum("n").alias("n_tokens"),
                F.sum(F.when(rare, F.when(c > 0, n).otherwise(0)).otherwise(F.col("n_known"))).alias("n_known"),
                F.sum(F.when(rare, n * F.log((c + 0.5) / below)).otherwise(F.col("base_score"))).alias("base_score"),
                F.sum(F.when(rare, n * F.col("subword")).otherwise(F.col("score"))).alias("score")))
    each = {k: F.col(k) / F.col("copies") for k in _SUMS}
    ten = math.log(10)
    return sums.select(
        F.col("_id").alias(id_column), each["n_tokens"].cast("long").alias("n_tokens"), each["n_known"].cast("long").alias("n_known"),
        F.lit(known).cast("long").alias("train_tokens"),
        ((each["base_score"] + math.log((ends + 0.5) / below)) / ten).alias("base_score"), ((each["score"] + end) / ten).alias("score")
    ).withColumn("n_tokens", F.col("n_tokens") + 1).withColumn("n_known", F.col("n_known") + int(ends > 0))


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of each word in all and in training texts, summed while they fit in memory."""
    counts = {True: Counter(), False: Counter()}

    def out() -> pd.DataFrame:
        found = pd.concat([pd.DataFrame({"word": list(c), "n": list(c.values()), "c": [n * train for n in c.values()]})
                           for train, c in counts.items()])
        for c in counts.values():
            c.clear()
        return found.astype({"n": "int64", "c": "int64"})

    for batch in batches:
        for text, train in zip(batch["_text"], batch["_train"], strict=True):
            counts[bool(train)].update((text or "").encode("utf-8", "replace").lower().split())
            if sum(map(len, counts.values())) > WORDS_AT_ONCE:
                yield out()
    yield out()


def _pieces(words: DataFrame, model: bytes, ends: int) -> tuple[dict[str, float | None], list[float], float]:
    """Log probabilities of pieces, of single bytes and of the end, from the
    counts of pieces in the training words. As many rows as the vocabulary has
    pieces reach the driver at most."""
    import sentencepiece

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import sentencepiece

        cut = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = np.zeros(cut.get_piece_size())
        for batch in batches:
            ids = cut.encode([w.decode("utf-8", "replace") for w in batch["word"]], num_threads=1)
            sizes = [len(i) for i in ids]
            n += np.bincount(np.fromiter((x for i in ids for x in i), int, sum(sizes)), np.repeat(batch["c"], sizes), len(n))
        yield pd.DataFrame({"id": np.flatnonzero(n), "n": n[n > 0].astype("int64")})

    n = dict(words.where("c > 0").select("word", "c").mapInPandas(counts, "id int, n long").groupBy("id").agg(F.sum("n")).collect())
    cut = sentencepiece.SentencePieceProcessor(model_proto=model)
    below = math.log(sum(n.values()) + ends + 0.5 * cut.get_piece_size())
    pieces: dict[str, float | None] = {}
    byte = [math.log(0.5) - below] * 256
    for i in range(cut.get_piece_size()):
        p, piece = math.log(n.get(i, 0) + 0.5) - below, cut.id_to_piece(i)
        if cut.is_byte(i):
            byte[int(re.fullmatch("<0x(..)>", piece)[1], 16)] = p
        elif not (cut.is_control(i) or cut.is_unknown(i)):
            pieces[piece] = p
            for size in range(1, len(piece)):
                pieces.setdefault(piece[:size], None)
    return pieces, byte, math.log(ends + 0.5) - below


def _parts(batches: Iterator[pd.DataFrame], frequent: dict[bytes, tuple], below: float) -> Iterator[pd.DataFrame]:
    """For each text a row with the sums of its frequent words, under a key that
    is no word, and a row for each other word (with 0 ``copies``)."""
    base = {w: math.log((c + 0.5) / below) for w, (c, _) in frequent.items()}
    for batch in batches:
        for start in range(0, len(batch), 500):
            out = []
            for i, text, key in batch.iloc[start:start + 500][["_id", "_text", "_hash"]].itertuples(index=False):
                n = known = 0
                first = second = 0.0
                for word, times in count_words(text).items():
                    if (found := frequent.get(word)) is None:
                        out.append((i, key, word, times, 0, 0, 0.0, 0.0))
                        continue
                    n += times
                    known += times * (found[0] > 0)
                    first += times * base[word]
                    second += times * found[1]
                out.append((i, key, b" %d" % key, n, 1, known, first, second))
            yield pd.DataFrame(out, columns=["_id", "_hash", "word", "n", "copies", "n_known", "base_score", "score"])
