"""Places in texts that match patterns, found with Spark's own functions.

A span is ``(start, order, end, kind)``: code points from 0, the end exclusive,
and the place of its kind in the list of rules. Sorting spans thus sorts by
start, then kind. Spans do not hold the text found, so secrets and personal data
are not stored with them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,order:int,end:int,kind:string>"
BLOCK = 256


@dataclass(frozen=True)
class Rule:
    """Leftmost, non-overlapping matches of ``pattern``; those that fail
    ``keep`` are dropped. Texts with none of ``hints`` cannot match; ``version``
    rises with each change."""

    kind: str
    pattern: str
    hints: tuple[str, ...] = ()
    keep: Callable[[Column], Column] | None = None
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.version}"


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def with_spans(texts: DataFrame, rules: list[Rule], text: str, out: str, wanted: Callable[[Rule], Column] | None = None) -> DataFrame:
    """``texts`` with the sorted spans of all rules in column ``out``.

    ``text`` must have no nulls. ``wanted`` tells for which rows a rule runs.
    """
    run = {}
    for rule in rules:
        found = F.regexp_extract_all(F.col(text), F.lit(rule.pattern), F.lit(0))
        may = F.lit(True) if wanted is None else wanted(rule)
        if rule.hints:
            some = F.lit(False)
            for hint in rule.hints:
                some = some | F.contains(F.col(text), F.lit(hint))
            may = may & some
        run[f"_found_{rule.kind}"] = F.when(may, found).otherwise(F.array().cast("array<string>"))
    columns = texts.columns
    placed = [_placed(F.col(text), F.col(f"_found_{r.kind}"), r, i) for i, r in enumerate(rules)]
    return texts.withColumns(run).select(*columns, F.sort_array(F.concat(*placed)).alias(out))


def _placed(text: Column, found: Column, rule: Rule, order: int) -> Column:
    places = located(text, found, rule.pattern)
    kept = F.filter(places, lambda p: rule.keep(p["value"])) if rule.keep else places
    spans = F.transform(kept, lambda p: F.struct(
        p["start"].alias("start"), F.lit(order).alias("order"), p["end"].alias("end"), F.lit(rule.kind).alias("kind")))
    return F.when(F.size(found) > 0, spans).otherwise(no_spans())


def located(text: Column, found: Column, pattern: str) -> Column:
    """``(start, end, value)`` of all matches ``found``, from the lengths of the
    text between them."""
    steps = F.zip_with(F.split(text, pattern, -1), found, lambda gap, value: F.length(gap) + F.length(value))
    return bound(running(steps, lambda a, b: a + b), lambda ends: F.transform(found, lambda value, i: F.struct(
        (F.get(ends, i) - F.length(value)).alias("start"), F.get(ends, i).alias("end"), value.alias("value"))))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column], levels: int = 2) -> Column:
    """For each of the integers, ``combine`` over it and all before it.

    Each step of an aggregate copies what it has gathered. So blocks are gathered
    one by one, and what lies before a block is added afterwards.
    """
    def gathered(block: Column) -> Column:
        return F.aggregate(block, F.array().cast("array<int>"), lambda done, x: F.concat(done, F.array(
            F.when(F.size(done) > 0, combine(F.element_at(done, -1), x)).otherwise(x))))

    if not levels:
        return gathered(values)
    starts = lambda all_: F.sequence(F.lit(1), F.greatest(F.size(all_), F.lit(1)), F.lit(BLOCK))
    blocks = bound(values, lambda all_: F.transform(starts(all_), lambda at: gathered(F.slice(all_, at, BLOCK))))
    return bound(blocks, lambda own: bound(
        running(F.transform(own, lambda block: F.get(block, F.size(block) - 1)), combine, levels - 1),
        lambda before: F.flatten(F.transform(own, lambda block, i: F.when(i == 0, block).otherwise(
            F.transform(block, lambda x: combine(F.get(before, i - 1), x)))))))


def touched(places: Column, spans: Column) -> Column:
    """``places``, structs with ``start`` and ``end``, as ``(place, known)``:
    whether some span shares a character with the place."""
    # In the order of where spans start and places end, a place is touched if a
    # span before it reaches beyond the place's start.
    events = F.sort_array(F.concat(
        F.transform(places, lambda p: F.struct(p["end"].alias("at"), F.lit(0).alias("is_span"), F.lit(0).alias("reach"), p.alias("place"))),
        F.transform(spans, lambda s: F.struct(s["start"].alias("at"), F.lit(1).alias("is_span"), s["end"].alias("reach"), F.lit(None).alias("place")))))
    marked = bound(events, lambda all_: bound(running(F.transform(all_, lambda e: e["reach"]), F.greatest), lambda reach: F.transform(
        all_, lambda e, i: F.struct(e["place"].alias("place"), (F.get(reach, i) > e["place"]["start"]).alias("known")))))
    return F.filter(marked, lambda m: m["place"].isNotNull())


def without_repeats(spans: Column) -> Column:
    """The distinct spans, sorted."""
    return bound(F.sort_array(spans), lambda all_: F.filter(all_, lambda s, i: (i == 0) | (s != F.get(all_, i - 1))))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest(spans: Column, kinds: list[str]) -> list[Column]:
    """The number of spans of each kind, and a hash of all these spans as listed."""
    own = F.filter(spans, lambda s: s["kind"].isin(kinds))
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return [*map(count, kinds), F.sha2(listed(own), 256).alias("base_sha256"), listed(spans).alias("spans")]


def masked(text: Column, spans: Column) -> Column:
    """The text with a star for each character within the sorted spans."""
    # With four bytes for each character, a part is cut out without counting
    # from the start. The mark of the byte order keeps one that the text has.
    mark = F.unhex(F.lit("0000FEFF"))
    cut = lambda wide, start, end: F.decode(F.concat(mark, F.substring(wide, start * 4 + 1, F.greatest(end - start, F.lit(0)) * 4)), "UTF-32")
    ends = running(F.transform(spans, lambda s: s["end"]), F.greatest)

    def parts(wide: Column, ends: Column) -> Column:
        before = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0))
        hidden = F.transform(spans, lambda s, i: F.concat(
            cut(wide, before(i), s["start"]), F.repeat(F.lit("*"), s["end"] - F.greatest(before(i), s["start"]))))
        return F.concat(F.array_join(hidden, ""), cut(wide, F.element_at(ends, -1), F.length(text)))

    return F.when(F.size(spans) > 0, bound(F.encode(text, "UTF-32"), lambda wide: bound(ends, lambda e: parts(wide, e)))).otherwise(text)
