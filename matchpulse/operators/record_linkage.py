"""Pairs of records that belong to one person, without known examples.

Each field of two records agrees, nearly agrees, differs or is missing. What this says
is learnt from the records: chance agreement from random pairs, and agreement within
one person by expectation-maximisation over candidate pairs. Only the counts of each
pattern of agreement reach the driver, of which there are a few thousand at most.

Candidates share a key of two or more fields. The keys overlap so little that two
damaged fields leave at least one of them whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchpulse.functions.text import surname
from matchpulse.session import checkpoint_root

FIELDS = ("first", "last", "born", "place", "nation", "height", "weight")
KEYS = (("born", "height"), ("last", "weight"), ("first", "place"), ("born", "last"), ("born", "first"), ("born", "short"),
        ("last", "first", "nation"), ("height", "weight", "first", "nation"))
RANDOM_GROUP = 32  # records, of which all pairs count as random ones
# Levels of agreement: 0 differs, 1 is close, 2 is equal. Where learning starts:
START = (0.05, 0.1, 0.85)
ROUNDS = 50


def _close(a: Column, b: Column) -> Column:
    """Equal, up to a letter lost or changed or two letters swapped, or different. An
    initial is close to each name that it begins."""
    size = F.least(F.length(a), F.length(b))
    initial = (size == 1) & (F.left(a, F.lit(1)) == F.left(b, F.lit(1)))
    few = F.levenshtein(a, b, 2)
    return F.when(a == b, 2).when(initial | ((few >= 0) & (few * 3 <= size)), 1).otherwise(0)


def _levels() -> dict[str, Column]:
    a, b = (lambda f, s=s: F.col(f"{s}.{f}") for s in "ab")
    turned = F.concat_ws("-", *(F.substring(b("born"), i, n) for i, n in ((1, 4), (9, 2), (6, 2))))
    levels = {f: _close(a(f), b(f)) for f in ("first", "place")}
    # The short form repeats the last name, so one of the two may be damaged.
    levels["last"] = F.greatest(_close(a("last"), b("last")), _close(a("short"), b("short")))
    levels["born"] = F.when(a("born") == b("born"), 2).when(a("born") == turned, 1).otherwise(0)
    levels |= {f: F.when(a(f) == b(f), 2).otherwise(0) for f in ("nation", "height", "weight")}
    known = {f: a(f).isNotNull() & b(f).isNotNull() for f in FIELDS}
    known["last"] = known["last"] | (a("short").isNotNull() & b("short").isNotNull())
    return {f: F.when(known[f], levels[f]) for f in FIELDS}


def people(entries: DataFrame) -> DataFrame:
    """One row for each ``player.id``: the personal fields of its latest entry.

    ``entries`` has ``player`` structs and ``fetched_at``."""
    p = F.col("player")
    fields = F.struct(p["name"].alias("name"), p["firstname"].alias("firstname"), p["lastname"].alias("lastname"),
                      p["birth"]["date"].alias("birth_date"), p["birth"]["place"].alias("birth_place"),
                      p["birth"]["country"].alias("birth_country"), p["nationality"].alias("nationality"),
                      p["height"].alias("height"), p["weight"].alias("weight"))
    return (entries.where(p["id"].isNotNull()).groupBy(p["id"].alias("ID"))
            .agg(F.max_by(fields, F.struct("fetched_at", fields)).alias("f")).select("ID", "f.*"))


def link_people(persons: DataFrame) -> DataFrame:
    """``ID``, ``linked_ID`` (the smaller id) and ``probability`` of each pair that is
    more likely one person than two. ``persons`` is as :func:`people` returns it."""
    checkpoint_root(persons.sparkSession)
    text = lambda c: F.when(F.trim(c) != "", F.lower(F.trim(c)))
    rows = persons.select(
        "ID", text("firstname").alias("first"), text("lastname").alias("last"), text(surname(F.col("name"))).alias("short"),
        text("birth_date").alias("born"), text("birth_place").alias("place"),
        F.coalesce(text("nationality"), text("birth_country")).alias("nation"), text("height").alias("height"), text("weight").alias("weight")).checkpoint()
    n = rows.count()
    levels = [c.cast("int").alias(f) for f, c in _levels().items()]

    def pairs(keyed: DataFrame) -> DataFrame:
        """Pairs of rows with an equal ``_key``, each once, with their levels."""
        a, b = keyed.alias("a"), keyed.alias("b")
        met = a.join(b, (F.col("a._key") == F.col("b._key")) & (F.col("a.ID") > F.col("b.ID")))
        return met.select(F.col("a.ID").alias("ID"), F.col("b.ID").alias("linked_ID"), *levels).dropDuplicates(["ID", "linked_ID"])

    groups = F.lit(max(1, n // RANDOM_GROUP))
    chance = pairs(rows.withColumn("_key", F.pmod(F.xxhash64("ID", F.lit("chance")), groups)))
    keys = F.array_compact(F.array(*(F.when(sum((F.col(f).isNull().cast("int") for f in key), F.lit(0)) == 0, F.xxhash64(F.lit(i), *key))
                                     for i, key in enumerate(KEYS))))
    candidates = pairs(rows.withColumn("_key", F.explode(keys))).checkpoint()
    counted = lambda found: {tuple(r[:-1]): r[-1] for r in found.groupBy(*FIELDS).count().collect()}
    weights, prior = learn(counted(candidates), counted(chance), n * (n - 1) / 2)
    evidence = F.lit(math.log(prior / (1 - prior)))
    for f, values in zip(FIELDS, weights, strict=True):
        evidence = evidence + F.coalesce(F.get(F.array(*map(F.lit, values)), F.col(f)), F.lit(0.0))
    probability = 1 / (1 + F.exp(-evidence))
    return candidates.select("ID", "linked_ID", probability.alias("probability")).where(F.col("probability") >= 0.5)


def learn(candidates: dict[tuple, int], chance: dict[tuple, int], all_pairs: float) -> tuple[list[list[float]], float]:
    """For each field, the log-odds that each level adds, and the share of all pairs
    that are one person, from counts of patterns."""
    def shares(counts: dict[tuple, float], field: int, start: tuple[float, ...], weight: float) -> list[float]:
        sums = [weight * s for s in start]
        for pattern, count in counts.items():
            if pattern[field] is not None:
                sums[pattern[field]] += count
        return [s / sum(sums) for s in sums]

    fields = range(len(FIELDS))
    by_chance = [shares(chance, f, (0.98, 0.01, 0.01), 1) for f in fields]
    same, prior = [list(START) for _ in fields], 1 / max(2.0, math.sqrt(2 * all_pairs))
    for _ in range(ROUNDS):
        weights = [[math.log(s / c) for s, c in zip(same[f], by_chance[f], strict=True)] for f in fields]
        odds = math.log(prior / (1 - prior))
        likely = {p: n / (1 + math.exp(-max(-700.0, odds + sum(weights[f][p[f]] for f in fields if p[f] is not None))))
                  for p, n in candidates.items()}
        same = [shares(likely, f, START, 2) for f in fields]
        # Pairs that share no key count as different people.
        prior = min(0.5, max(sum(likely.values()), 0.5) / max(2.0, all_pairs))
    return weights, prior
