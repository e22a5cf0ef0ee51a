"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes in windows, forwards and backwards, and gives
every position a probability for each language. A document's probabilities are
the means over its positions. Training is backpropagation through time in numpy
on a bounded sample of labelled rows; prediction runs in the tasks of Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 64
WINDOWS_AT_ONCE = 2_048
HIDDEN = 8
UNKNOWN = "und"
Weights = dict[str, np.ndarray]


def encode(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)


def windows(data: np.ndarray) -> np.ndarray:
    """The bytes in rows of ``WINDOW``, the last one filled up with zeros."""
    out = np.zeros(-(-len(data) // WINDOW) * WINDOW, np.uint8)
    out[:len(data)] = data
    return out.reshape(-1, WINDOW)


def _direction(w: Weights, side: str, x: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states (time, row, unit) of one direction over ``x`` (time, row).
    ``keep`` gets what backpropagation needs."""
    (in_r, in_z, in_c), (re_r, re_z, re_c) = w["in" + side], w["re" + side]
    h, states = np.zeros((x.shape[1], HIDDEN), np.float32), np.empty((*x.shape, HIDDEN), np.float32)
    for t in range(WINDOW) if side == "f" else range(WINDOW - 1, -1, -1):
        r, z = _gate(in_r, re_r, x[t], h), _gate(in_z, re_z, x[t], h)
        c = in_c.take(x[t], axis=0)
        c += (r * h) @ re_c
        np.tanh(c, out=c)
        if keep is not None:
            keep.append((t, h, r, z, c))
        h = np.add(c, z * (h - c), out=states[t])
    return states


def _gate(into: np.ndarray, again: np.ndarray, x: np.ndarray, h: np.ndarray) -> np.ndarray:
    """The sigmoid of twice the sum, written with tanh."""
    out = into.take(x, axis=0)
    out += h @ again
    np.tanh(out, out=out)
    out += np.float32(1)
    out *= np.float32(0.5)
    return out


def _labels(w: Weights, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Probabilities (language, time, row)."""
    flat = lambda h: h.reshape(-1, HIDDEN).T
    s = w["outf"].T @ flat(forward) + w["outb"].T @ flat(backward) + w["bias"][:, None]
    s = np.exp(s - s.max(axis=0))
    return (s / s.sum(axis=0)).reshape(-1, *forward.shape[:2])


def _gradients(w: Weights, x: np.ndarray, y: np.ndarray) -> tuple[Weights, float]:
    """Gradients of the mean cross-entropy over all positions, and its value."""
    kept = {"f": [], "b": []}
    h = {s: _direction(w, s, x, kept[s]) for s in kept}
    p = _labels(w, h["f"], h["b"])
    real = (x != 0) / np.float32(max(1, (x != 0).sum()))
    truth = np.eye(len(p), dtype=np.float32)[:, y][:, None]
    d = np.moveaxis((p - truth) * real, 0, -1).astype(np.float32)
    g = {"bias": d.sum(axis=(0, 1))}
    for s in kept:
        g["out" + s] = h[s].reshape(-1, HIDDEN).T @ d.reshape(-1, len(p))
        into, u = d @ w["out" + s].T, w["re" + s]
        g["in" + s], g["re" + s] = np.zeros_like(w["in" + s]), np.zeros_like(u)
        later = np.zeros_like(into[0])
        for t, before, r, z, c in reversed(kept[s]):
            dh = into[t] + later
            dc = dh * (1 - z) * (1 - c * c)
            dz = dh * (before - c) * 2 * z * (1 - z)
            drh = dc @ u[2].T
            dr = drh * before * 2 * r * (1 - r)
            later = dh * z + drh * r + dr @ u[0].T + dz @ u[1].T
            for i, (seen, error) in enumerate(((before, dr), (before, dz), (r * before, dc))):
                g["re" + s][i] += seen.T @ error
                np.add.at(g["in" + s][i], x[t], error)
    return g, float(-(np.log(np.maximum(p, 1e-9)) * truth * real).sum())


def train(x: np.ndarray, y: np.ndarray, languages: int, steps: int = 300, rows: int = 192, seed: int = 7) -> Weights:
    """Weights fitted by Adam to windows ``x`` with language numbers ``y``."""
    x = x.astype(np.intp)
    rng, n = np.random.default_rng(seed), HIDDEN
    shape = {"bias": (languages,)} | {k + s: v for s in "fb" for k, v in
                                      (("in", (3, 256, n)), ("re", (3, n, n)), ("out", (n, languages)))}
    w = {k: (rng.standard_normal(v) * (0 if k == "bias" else 0.3)).astype(np.float32) for k, v in shape.items()}
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(x), rows)
        g, _ = _gradients(w, np.ascontiguousarray(x[chosen].T), y[chosen])
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for k in w:
            first[k] = 0.9 * first[k] + 0.1 * g[k]
            second[k] = 0.99 * second[k] + 0.01 * g[k] ** 2
            w[k] -= (rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return w


def predict(w: Weights, texts: list[str]) -> np.ndarray:
    """The mean of the probabilities over all positions of each text."""
    parts = [windows(encode(t)) for t in texts]
    total = np.zeros((len(texts), len(w["bias"])))
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
    x = np.concatenate([*parts, np.zeros((0, WINDOW), np.uint8)])
    for start in range(0, len(x), WINDOWS_AT_ONCE):
        part = np.ascontiguousarray(x[start:start + WINDOWS_AT_ONCE].T, np.intp)
        p = _labels(w, _direction(w, "f", part), _direction(w, "b", part))
        np.add.at(total, owner[start:start + WINDOWS_AT_ONCE], (p * (part != 0)).sum(axis=1).T)
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def sample_windows(labelled: DataFrame, id_column: str, text_column: str, lang_column: str,
                   documents: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, windows and their language numbers: from each language up to
    ``documents`` documents in the order of a hash, four windows' worth of text
    from a place in each that the hash decides."""
    text, mix = F.col(text_column), F.xxhash64(F.col(id_column), F.lit(5))
    size = WINDOW * 4
    start = F.pmod(mix, F.greatest(F.lit(1), F.length(text) - size)).cast("int") + 1
    # Parts of a language are ranked first, so that no task gets all of a common one.
    order = lambda *keys: F.row_number().over(Window.partitionBy("lang", *keys).orderBy("mix", "part"))
    rows = (labelled.where(text.isNotNull() & F.col(lang_column).isNotNull())
            .select(F.col(lang_column).alias("lang"), mix.alias("mix"), F.substring(text, start, F.lit(size)).alias("part"))
            .withColumn("bucket", F.pmod("mix", F.lit(64)))
            .withColumn("n", order("bucket")).where(F.col("n") <= documents)
            .withColumn("n", order()).where(F.col("n") <= documents)
            .orderBy("mix", "part").select("lang", "part").collect())
    languages = sorted({r["lang"] for r in rows})
    parts = [windows(encode(r["part"])) for r in rows]
    y = np.repeat([languages.index(r["lang"]) for r in rows], [len(p) for p in parts]).astype(int)
    return languages, np.concatenate([*parts, np.zeros((0, WINDOW), np.uint8)]), y


def with_language(documents: DataFrame, training: Column, out: str, id_column: str = "doc_id", text_column: str = "text",
                  lang_column: str = "lang", sample: int = 1_000) -> DataFrame:
    """``documents`` with a column ``out`` (replaced if there): each text's
    language ``lang_pred`` and its probability ``score``.

    The network is fitted to at most ``sample`` documents of each language among
    the rows where ``training`` holds and text and language are known. Whole
    texts are read for the prediction, and nothing but the text. A text that is
    null or has no letter is ``und`` with score 0, as is every text if there is
    nothing to learn from.
    """
    languages, x, y = sample_windows(documents.where(training), id_column, text_column, lang_column, sample)
    w = train(x, y, len(languages)) if len(x) else None

    @F.pandas_udf("lang_pred string, score double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield _label(w, languages, texts.to_list())

    # Spark repeats a deterministic function for each filter on its result.
    return documents.withColumn(out, label.asNondeterministic()(F.col(text_column)))


def _label(w: Weights | None, languages: list[str], texts: list[str | None]) -> pd.DataFrame:
    names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    known = [i for i, t in enumerate(texts) if w and t and any(map(str.isalpha, t))]
    for start in range(0, len(known), 256):
        some = known[start:start + 256]
        for i, p in zip(some, predict(w, [texts[i] for i in some]), strict=True):
            names[i], scores[i] = languages[p.argmax()], float(p.max())
    return pd.DataFrame({"lang_pred": names, "score": scores})
