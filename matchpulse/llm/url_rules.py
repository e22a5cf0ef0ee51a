"""Allow and block rules for URLs, matched by a sorted sweep over host keys.

A host key lists a host's labels from the top-level domain down, each closed
by a dot (``com.example.www.``). All subdomains of a rule's host then share its
key as a prefix, so each rule covers one interval of the sorted keys, and two
intervals are nested or apart. URLs and rules meet in a sort-merge range join:
both are cut at the same key boundaries, a rule goes to every range that its
interval touches, and one pass over each sorted range keeps a stack of the
rules that are open at the current key.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchpulse.llm.common import ascii_lower

ROWS_PER_RANGE = 200_000
SAMPLES_PER_RANGE = 30
_ORDER = ["_range", "_key", "_is_url"]


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both empty for null or a URL without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return ascii_lower(part(1)), part(2)


def _host_key(host: Column) -> Column:
    return F.when(host == "", "").otherwise(
        F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit(".")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """The rule that decides each URL.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the URL's path starts with the rule's path. Of several
    that fit, the longest host plus path wins, then the longer host, then the
    verdict that sorts last. Returns the id, ``host``, ``path``, ``rule`` (host
    plus path, null if none fits) and ``verdict`` (``default`` if none fits),
    one row for each input row. Null and malformed URLs have an empty host,
    which no rule fits; rules with a null part or an empty host are ignored.
    Other columns of either table are not read.
    """
    host, path = split_url(F.col(url_column))
    urls = pages.select(F.col(id_column).alias("_id"), host.alias("_host"), path.alias("_path"))
    # The path and a hash of the row spread a host that has a large share of all rows.
    urls = urls.withColumn("_key", F.concat(_host_key(F.col("_host")), F.lit(" "), "_path", F.lit(" "),
                                            F.hex(F.xxhash64("_id", "_path"))))
    spark = pages.sparkSession
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-pages.count() // ROWS_PER_RANGE))
    sample = sorted(r[0] for r in urls.select("_key").orderBy(F.xxhash64("_key")).limit(SAMPLES_PER_RANGE * ranges).collect())
    bounds = [sample[i * len(sample) // ranges] for i in range(1, ranges)] if sample else []

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: bisect_right(bounds, k)).astype("int32")

    @F.pandas_udf("int")
    def last_range_of(keys: pd.Series) -> pd.Series:
        # "/" follows "." in the order of characters, so this ends the interval of the prefix.
        return keys.map(lambda k: bisect_left(bounds, k[:-1] + "/")).astype("int32")

    opened = (rules.select(ascii_lower(F.col("host")).alias("_host"), F.col("path").alias("_path"), F.col("verdict").alias("_verdict"))
              .where("_host != '' AND _path IS NOT NULL AND _verdict IS NOT NULL").distinct()
              .withColumn("_key", _host_key(F.col("_host")))
              .withColumn("_range", F.explode(F.sequence(range_of("_key"), last_range_of("_key"))))
              .withColumn("_is_url", F.lit(False)))
    both = (urls.withColumn("_range", range_of("_key")).withColumn("_is_url", F.lit(True))
            .unionByName(opened, allowMissingColumns=True))
    id_type = urls.schema["_id"].dataType.simpleString()

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stack: list[tuple[str, dict[str, tuple]]] = []  # of host keys, each with its rules by path
        for batch in batches:
            found = []
            for page, key, is_url, url_host, url_path, verdict in zip(
                    *(batch[c] for c in ("_id", "_key", "_is_url", "_host", "_path", "_verdict")), strict=True):
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if is_url:
                    _, _, decided, rule = _longest(stack, url_path) or (0, 0, default, None)
                    found.append((page, url_host, url_path, rule, decided))
                    continue
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}))
                rule = (len(url_host) + len(url_path), len(url_host), verdict, url_host + url_path)
                stack[-1][1][url_path] = max(rule, stack[-1][1].get(url_path, rule))
            yield pd.DataFrame(found, columns=["_id", "_host", "_path", "rule", "verdict"], dtype=object)

    return (both.repartitionById(ranges, F.col("_range")).sortWithinPartitions(*_ORDER)
            .mapInPandas(sweep, f"_id {id_type}, _host string, _path string, rule string, verdict string")
            .toDF(id_column, "host", "path", "rule", "verdict"))


def _longest(stack: list[tuple[str, dict[str, tuple]]], path: str) -> tuple | None:
    """The longest rule among the open hosts whose path starts ``path``."""
    best = None
    for _, by_path in stack:
        # Look up the path's prefixes, or try each rule, whichever is less.
        fits = ((by_path[path[:n]] for n in range(len(path) + 1) if path[:n] in by_path) if len(path) < len(by_path)
                else (rule for start, rule in by_path.items() if path.startswith(start)))
        best = max([best, *fits] if best else fits, default=None)
    return best
