"""Personal identifiers in texts, known by their form or by the words before them.

Patterns find addresses and numbers of a known form. These are the seeds of a
bootstrap: a word that mostly stands right before them becomes a cue. Words and the
tokens after them form a graph, over which confidence spreads until no cue is new: a
word is as sure as the share of likely identifiers among the tokens after it, and a
token is as likely as the share of cues among the other words before it. Cues then
mark identifiers of unknown form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchpulse.llm.common import durable, small
from matchpulse.llm.spans import SPAN, Rule, located, no_spans, touched, with_spans


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check of card numbers: from the right, every
    second digit counts double, less 9 if over 9."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(digits, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _first_of(characters: str) -> str:
    """A run of these characters is entered at its start or after a match only,
    which finds the same matches without trying each place of a long run."""
    return rf"(?:(?<![{characters}])|\G)"


RULES = [
    Rule("email", _first_of("A-Za-z0-9._%+-") + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++", ("@",)),
    Rule("ip", _first_of("0-9") + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", (".",),
         lambda v: v.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$")),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", (), lambda v: F.length(_digits(v)).between(12, 19) & _luhn(v)),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", ("+",), lambda v: F.length(_digits(v)).between(9, 15)),
]
# A word of letters, perhaps a colon, and a token with a digit or an at sign.
SLOT = r"(?<!\S)\p{L}{2,}+:?+\s++[^\s0-9@]*+[0-9@]\S*+"


def find_identifiers(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     confidence: float = 0.6, seeds: int = 3) -> DataFrame:
    """Each row's id and ``spans``: all places of identifiers in the whole text.

    Spans of kind ``context`` were found by cues only. A cue needs ``seeds``
    different identifiers, of known form or found by other cues, and a confidence
    of ``confidence``, measured over its uses before tokens with a digit or an at
    sign. A word with a colon and the same word without are two. A null text counts
    as an empty one. Other columns are not read.
    """
    rows = documents.select(F.col(id_column).alias("_id"), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    known = with_spans(rows, RULES, "_text", "_spans")
    slots = known.withColumn("_found", F.regexp_extract_all("_text", F.lit(SLOT), F.lit(0)))
    # Words and tokens are compared by hashes, so that no personal data is stored.
    token = lambda value: F.regexp_extract(value, r"^\S++\s++(\S++)", 1)
    places = F.transform(located(F.col("_text"), F.col("_found"), SLOT), lambda p: F.struct(
        (p["end"] - F.length(token(p["value"]))).alias("start"), p["end"].alias("end"),
        F.xxhash64(F.lower(F.regexp_extract(p["value"], r"^\S++", 0))).alias("cue"), F.xxhash64(token(p["value"])).alias("token")))
    found = durable(slots.select("_id", F.xxhash64("_text").alias("_hash"), "_spans",
                                 F.when(F.size("_found") > 0, touched(places, F.col("_spans"))).alias("_slots")))
    uses = found.select("_id", "_hash", F.explode("_slots").alias("_slot")).select("_id", "_hash", "_slot.place.*", "_slot.known")
    uses = durable(uses)
    cues = _sure_cues(uses, confidence, seeds)
    new = (uses.where("NOT known").join(small(cues), "cue")
           .select("_id", "_hash", F.struct("start", F.lit(len(RULES)).alias("order"), "end", F.lit("context").alias("kind")).cast(SPAN).alias("_new"))
           .groupBy("_id", "_hash").agg(F.collect_set("_new").alias("_more")))
    same = [F.col("f._id").eqNullSafe(F.col("n._id")), F.col("f._hash") == F.col("n._hash")]
    return (found.drop("_slots").alias("f").join(small(new).alias("n"), same, "left")
            .select(F.col("f._id").alias(id_column), F.array_sort(F.concat("_spans", F.coalesce("_more", no_spans()))).alias("spans")))


def _sure_cues(uses: DataFrame, confidence: float, seeds: int) -> DataFrame:
    """The cues once no more are found. Each step keeps those it had, since the
    tokens after them only get likelier."""
    edges = durable(uses.groupBy("cue", "token").agg(F.count("*").alias("n"), F.max(F.col("known").cast("double")).alias("known")))
    likely, before = edges.withColumn("p", F.col("known")), 0
    while True:
        cues = durable(likely.groupBy("cue").agg((F.sum(F.col("n") * F.col("p")) / F.sum("n")).alias("c"),
                                                 F.count_if(F.col("p") >= confidence).alias("k"))
                       .where((F.col("c") >= confidence) & (F.col("k") >= seeds)).select("cue", F.lit(1).alias("sure")))
        found = cues.count()
        if found == before:
            return cues.select("cue")
        before = found
        tokens = durable(edges.join(small(cues), "cue", "left").groupBy("token")
                         .agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("sure")).alias("after_cues")).where("after_cues > 0"))
        # A word says nothing about itself: its own uses do not count.
        others = F.coalesce(F.try_divide("after_cues", F.col("all") - F.col("n")), F.lit(0.0))
        likely = edges.join(small(tokens), "token", "left").withColumn("p", F.greatest("known", F.least(F.lit(1.0), others)))
