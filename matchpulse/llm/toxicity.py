"""Toxicity of texts whose words may be disguised.

A noisy channel undoes leetspeak, stretched letters and spaced-out words: the
readings of a disguised word form a lattice of characters, and a Viterbi search
finds the one that is likeliest under a character model of plain words and the
cost of each disguise. In spaced-out text each gap is read both as nothing and as
the end of a word. The restored words are then looked up in a list of words
and word beginnings that mark toxic training texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters that a sign stands for in leetspeak.
LEET = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
        "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
# Log costs. A sign that can be a letter is rarely a mere separator.
SUBSTITUTED, SEPARATOR, DROPPED, STRETCHED, UNSEEN = -0.5, -0.5, -10.0, -0.3, -9.0
# A doubled letter that stands for one, a gap that ends a word, a word that leaves
# the beginnings known to the model, and at most for a letter to be a word.
DOUBLED, PARTED, NOVEL, ALONE = -2.0, -1.5, -5.0, -4.0
# Beginnings of words count as known from so many uses.
FAMILIAR = 4
# Single characters with one space between them, three at least.
SPACED = re.compile(r"(?<!\S)\S(?:[ ]\S){2,}(?!\S)")
REPEATED = re.compile(r"(.)\1\1")
TWICE = re.compile(r"(.)\1")
RUNS = re.compile(r"(.)\1*", re.S)
SIGNS = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]))
BEGINNINGS = range(4, 9)
Model = dict[str, float]


def character_model(words: Counter) -> Model:
    """Log probabilities of each character after the two before it, and after
    all of the word before it where that is familiar; a space stands before and
    after a word."""
    uses, contexts = Counter(), Counter()
    for word, n in words.items():
        text = f"  {word} "
        for i in range(2, len(text)):
            uses[text[i - 2:i + 1]] += n
            contexts[text[i - 2:i]] += n
            if i > 3 and n >= FAMILIAR:
                uses[text[1:i + 1]] += n
                contexts[text[1:i]] += n
    return {k: math.log(n / (contexts[k[:-1]] + 1)) for k, n in uses.items()}


def restore(token: str, model: Model) -> str:
    """The likeliest plain reading of a lower-case token."""
    best = {"  ": (0.0, None)}
    for run in RUNS.finditer(token):
        sign, times = run[1], len(run[0])
        if sign.isalpha():
            choices = [(sign, 0.0)] if times == 1 else [(sign * 2, 0.0), (sign, DOUBLED)] if times == 2 else [(sign, STRETCHED), (sign * 2, STRETCHED)]
        else:
            choices = [("", DROPPED if sign in LEET else SEPARATOR), *((c * n, SUBSTITUTED + 5 * STRETCHED * (n < times)) for c in LEET.get(sign, "") for n in {1, min(times, 2)})]
        ahead: dict[str, tuple[float, tuple | None]] = {}
        for context, (score, text) in best.items():
            for letters, cost in choices:
                total, last = score + cost, context
                for letter in letters:
                    total += model.get(last + letter, UNSEEN)
                    last = last[1] + letter
                if last not in ahead or total > ahead[last][0]:
                    ahead[last] = (total, (text, letters) if letters else text)
        best = ahead
    return _joined(max(((score + model.get(last + " ", UNSEEN), text) for last, (score, text) in best.items()), key=lambda x: x[0])[1])


def restore_spaced(run: str, model: Model) -> str:
    """The likeliest words of a lower-case run of single characters with a space
    between them.

    The state is the word so far while it is a familiar beginning, else its last
    two characters, so the time taken grows with the length of the run only.
    """
    best = {"  ": (0.0, None)}
    for i, sign in enumerate(run[::2]):
        if i:
            for context, (score, text) in list(best.items()):
                total = score + PARTED + _after(context, " ", model)[0]
                if "  " not in best or total > best["  "][0]:
                    best["  "] = (total, (text, " "))
        choices = [(sign, 0.0)] if sign.isalpha() else [
            ("", DROPPED if sign in LEET else SEPARATOR), *((c, SUBSTITUTED) for c in LEET.get(sign, ""))]
        ahead: dict[str, tuple[float, tuple | None]] = {}
        for context, (score, text) in best.items():
            for letter, cost in choices:
                step, last = _after(context, letter, model) if letter else (0.0, context)
                ways = [(score + cost + step, last, (text, letter) if letter else text)]
                if letter and letter == context[-1]:
                    ways.append((score + cost + STRETCHED, context, text))
                for total, last, longer in ways:
                    if last not in ahead or total > ahead[last][0]:
                        ahead[last] = (total, longer)
        best = ahead
    return _joined(max(((score + _after(last, " ", model)[0], text) for last, (score, text) in best.items()), key=lambda x: x[0])[1])


def _after(context: str, letter: str, model: Model) -> tuple[float, str]:
    """The log probability of a character, and the context after it."""
    longer = context + letter
    if letter == " " == context[0] and len(context) == 2:
        return max(model.get(longer, UNSEEN), ALONE), "  "
    if longer in model:
        return model[longer], longer if longer[0] == " " != longer[1] else longer[-2:]
    return model.get(longer[-3:], UNSEEN) + NOVEL * (len(context) > 2), longer[-2:]


def _joined(text: tuple | None) -> str:
    parts = []
    while text:
        text, letters = text
        parts.append(letters)
    return "".join(reversed(parts))


def reader(model: Model) -> Callable[[str], str]:
    """Restores tokens and spaced-out runs, and remembers the latest ones."""
    return lru_cache(100_000)(lambda token: (restore_spaced if " " in token else restore)(token, model))


def squeezed(word: str) -> str:
    """The word with one letter for each run of the same letter."""
    return RUNS.sub(r"\1", word)


def plain_words(text: str, read: Callable[[str], str], doubtful: Callable[[str], bool] = lambda word: True) -> Iterator[str]:
    """The distinct restored words; ``read`` restores a disguised token or a
    spaced-out run. Words of letters only, some of them doubled, are restored
    where ``doubtful`` holds."""
    text = text.lower()
    for token in set(text.split()):
        core = token.strip(SIGNS)
        if core.isalpha() and not REPEATED.search(core):
            yield core
            if TWICE.search(core) and doubtful(core):
                yield read(core)
        if core != token or not core.isalpha() or REPEATED.search(core):
            if len(token) > 2 and any(map(str.isalpha, token)) and _disguised(token, core):
                yield from map(read, {token, core})
            yield from re.findall(r"[^\W\d_]+", core)
    for spaced in SPACED.finditer(text):
        yield from read(spaced[0]).split()


def _disguised(token: str, core: str) -> bool:
    return bool(REPEATED.search(core)) or any(c in LEET or not c.isalnum() for c in core) or (
        token != core and any(c in LEET for c in token) and not REPEATED.search(token[len(core):]))


def marks(word: str) -> list[str]:
    """The word, and its beginnings with a star."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if n < len(word))]


def learn_marks(toxic: list[set[str]], clean: list[set[str]], least: int = 4, precision: float = 0.85) -> dict[str, float]:
    """Words and beginnings that tell toxic texts, each with the share of toxic
    texts among those that have it.

    The mark found in most toxic texts comes first; one in a clean text weighs
    as ten. A text with three chosen marks no longer counts for the next, so
    that harmless words of repeated toxic texts are not taken.
    """
    bad = Counter(m for words in toxic for m in {m for w in words for m in marks(w)})
    bad = {m: n for m, n in bad.items() if n >= least}
    good = Counter(m for words in clean for m in {m for w in words for m in marks(w)} if m in bad)
    share = {m: (n + 0.5) / (n + good[m] + 1) for m, n in bad.items()}
    where = defaultdict(set)
    for i, words in enumerate(toxic):
        for m in {m for w in words for m in marks(w)}:
            # A beginning also stands for words not seen, so it has to be purer.
            if share.get(m, 0) >= (precision if m[-1] != "*" or not good[m] else 0.98):
                where[m].add(i)
    chosen: dict[str, float] = {}
    times = Counter()
    while where:
        mark = max(where, key=lambda m: (len(where[m]) - 10 * good[m], share[m], len(m), m))
        texts = where.pop(mark)
        chosen[mark] = share[mark]
        times.update(texts)
        explained = {i for i in texts if times[i] == 3}
        where = {m: left for m, texts in where.items() if len(left := texts - explained) >= least}
    return chosen


def score_toxicity(documents: DataFrame, labels: DataFrame, training: Column, id_column: str = "doc_id",
                   text_column: str = "text", toxic_column: str = "toxic", sample: int = 2_000) -> DataFrame:
    """How likely each whole text is toxic: ``score`` from 0 to 1 and ``predicted``.

    Learns from at most ``sample`` toxic and twice as many clean documents of up
    to 20,000 characters, taken in the order of a hash from those ``labels``
    where ``training`` holds; labels other than 0 and 1 are ignored. Texts with
    no mark, null and empty ones included, get the score 0.02. Returns the id
    and both columns for each input row; other columns are not read.
    """
    mark = F.col(toxic_column).cast("int")
    known = labels.where(training).groupBy(F.col(id_column).alias("_id")).agg(F.max(mark).alias("_toxic"))
    some = lambda value, n: known.where(F.col("_toxic") == value).orderBy(F.xxhash64("_id"), "_id").limit(n)
    # A bounded number of short rows.
    chosen = F.broadcast(some(1, sample).unionByName(some(0, 2 * sample)))
    texts = (documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
             .where(F.length("_text") <= 20_000).join(chosen, "_id").select("_toxic", "_text").collect())
    model = character_model(Counter(w for r in texts for t in r["_text"].lower().split() if (w := t.strip(SIGNS)).isalpha()))
    read = reader(model)
    sets = {k: [set(plain_words(r["_text"], read)) for r in texts if r["_toxic"] == k] for k in (0, 1)}
    found = learn_marks(sets[1], sets[0])
    known = {squeezed(m) for m in found}

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        read = reader(model)
        for texts in batches:
            yield pd.Series([_score(t, read, found, known) for t in texts], dtype=float)

    return (documents.select(F.col(id_column), score(F.col(text_column)).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def _score(text: str | None, read: Callable[[str], str], found: dict[str, float], known: set[str]) -> float:
    """One minus the chance that none of the text's marks tells rightly.
    ``known`` has the marks with single letters for doubled ones."""
    def doubtful(word: str) -> bool:
        # No reading of other words can have a mark.
        short = squeezed(word)
        return short in known or any(short[:n] + "*" in known for n in range(1, BEGINNINGS.stop))

    clean = 0.98
    for m in {m for w in plain_words(text or "", read, doubtful) for m in marks(w) if m in found}:
        clean *= 1 - found[m]
    return 1 - clean
