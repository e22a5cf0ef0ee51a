"""Training mixtures: documents drawn to meet weights in a tree of groups.

The token budget flows down a tree, for example domain, language, source. At
each node the children share it by weight. A child that cannot use its part, as
its documents repeated for all epochs have too few tokens, leaves the rest to
its siblings; only what a whole subtree lacks goes to the siblings of its root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchpulse.llm.common import durable, small

PARTS = 65_536  # of each leaf's order; only one of them is sorted


def _tokens(text: Column) -> Column:
    """The number of words between white space."""
    plain = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " "))
    return F.when(plain == "", 0).otherwise(F.length(plain) - F.length(F.replace(plain, F.lit(" "), F.lit(""))) + 1)


def budgets(leaves: DataFrame, levels: list[str], weights: list[dict[str, float]], total: float) -> DataFrame:
    """``leaves`` (the level columns and ``room``, the most tokens a leaf can
    give) with the tokens each shall give, as ``budget``.

    ``weights`` has a dict for each level; a name that it lacks weighs 1. A leaf under
    a name that weighs 0 gives nothing, so its room counts at no level.
    """
    def weight_of(level: str, names: dict[str, float]) -> Column:
        weight = F.lit(1.0)
        for name, w in names.items():
            weight = F.when(F.col(level) == name, float(w)).otherwise(weight)
        return weight

    given, asked = None, leaves
    for level, names in zip(levels, weights, strict=True):
        leaves = leaves.withColumn("room", F.when(weight_of(level, names) > 0, F.col("room")).otherwise(0))
    for depth, level in enumerate(levels, 1):
        above = levels[:depth - 1]
        nodes = leaves.groupBy(levels[:depth]).agg(F.sum("room").alias("room"))
        nodes = nodes.join(given, above) if given is not None else nodes.withColumn("above", F.lit(float(total)))
        nodes = nodes.withColumn("w", weight_of(level, weights[depth - 1])).withColumn("full", F.when(F.col("w") > 0, F.col("room") / F.col("w")))
        # Children in the order in which they run out as the level of tokens
        # for each unit of weight rises. The first that does not run out sets it.
        order = Window.partitionBy(above or [F.lit(0)]).orderBy(F.asc_nulls_first("full"), level)
        before = F.coalesce(F.sum(F.when(F.col("w") > 0, F.col("room"))).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        rest = F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("rise", F.when(F.col("w") > 0, (F.col("above") - before) / rest))
        stop = F.first(F.when(F.col("full") > F.col("rise"), F.col("rise")), ignorenulls=True).over(
            order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        part = F.when(F.col("w") > 0, F.least("room", F.coalesce(stop * F.col("w"), F.col("room")))).otherwise(0.0)
        given = nodes.withColumn("above", part).select(*levels[:depth], "above")
    return asked.join(given.withColumnRenamed("above", "budget"), levels)


def mix(documents: DataFrame, levels: dict[str, Column], weights: list[dict[str, float]], share: float = 0.5,
        epochs: int = 3, seed: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents drawn to the weights, with the columns of ``documents`` and ``epoch``.

    ``levels`` names the levels of the tree, from the top, and what each is for
    a document; null is a group of its own, named by an empty text. The budget
    is ``share`` of all tokens (words between white space). A leaf gives whole
    epochs of all its documents, and of the last epoch those that come first in
    an order seeded for it, up to the document that reaches the budget. No
    document comes more than ``epochs`` times. Documents without words are
    never drawn. A column ``epoch`` of ``documents`` is replaced.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    rows = documents.select(F.struct(*(c for c in documents.columns if c != "epoch")).alias("_row"), F.col(id_column).alias("_id"), *(
        F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, levels.values(), strict=True)))
    text = F.col("_row").getField(text_column)
    light = durable(rows.select("_id", *names, _tokens(text).alias("_tokens")).where("_tokens > 0"))
    leaves = light.groupBy(names).agg(F.sum("_tokens").alias("_all")).withColumn("room", F.col("_all") * epochs)
    total = (light.agg(F.sum("_tokens")).first()[0] or 0) * share
    shares = budgets(durable(leaves), names, weights, total)
    shares = durable(shares.select(*names, F.floor(F.col("budget") / F.col("_all") + 1e-9).cast("int").alias("_whole"),
                                   (F.col("budget") % F.col("_all")).alias("_rest")))
    order = lambda key: F.xxhash64(F.lit(seed), "_whole", key)
    part = lambda key: F.pmod(F.shiftright(order(key), 32), F.lit(PARTS))
    # The part of the last epoch's order in which the budget is reached.
    sums = light.join(small(shares), names).groupBy(*names, "_rest", part("_id").alias("_part")).agg(F.sum("_tokens").alias("_t"))
    upto = F.sum("_t").over(Window.partitionBy(names).orderBy("_part"))
    cut = (sums.withColumn("_upto", upto).where("_upto - _t < _rest")
           .groupBy(names).agg(F.max("_part").alias("_cut"), F.max(F.col("_upto") - F.col("_t")).alias("_before")))
    plan = durable(shares.join(cut, names, "left"))
    # Words are counted again only where the order is cut.
    drawn = rows.where(text.rlike(r"\S")).join(small(plan), names).withColumn("_part", part("_id"))
    within = Window.partitionBy(names).orderBy(order("_id"), "_id").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("_before") + F.coalesce(F.sum("_tokens").over(within), F.lit(0))
    edge = drawn.where("_part = _cut").withColumn("_tokens", _tokens(text)).withColumn("_last", reached < F.col("_rest"))
    sure = drawn.where("_cut IS NULL OR _part != _cut").withColumn("_last", F.coalesce(F.col("_part") < F.col("_cut"), F.lit(False)))
    times = F.col("_whole") + F.col("_last").cast("int")
    return (sure.unionByName(edge.drop("_tokens")).withColumn("_times", times).where("_times > 0")
            .select("_row.*", F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("epoch")))
