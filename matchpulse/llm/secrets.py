"""Secret scans that read each distinct text once for each version of a rule.

Texts are addressed by the hash of their content, as are the versions of a file
in its history. A ledger says which rules, in which version, have read a text
and what they found. A scan reads only what the ledger lacks, and a join brings
the findings back to every place where the text stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchpulse.llm.common import durable, small
from matchpulse.llm.spans import SPAN, Rule, masked, no_spans, with_spans, without_repeats

_KEYS = "(?i:password|passwd|secret|token|api_?key)"
_SIGN = r"""["']?\x20*[:=]\x20*["']?"""
# A private key: all up to the END line or, where that is missing, the header
# fields, the long runs of base64 and a last short line.
_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[\x20\t>]*+"
_PEM = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
        rf"|(?:{_BREAK}[A-Za-z-]++:\x20[^\n\\]*+)*+(?:(?:\s|\\[nr]|[\"'>])*+[A-Za-z0-9+/=]{{20,}}+)*+"
        rf"(?:{_BREAK}[A-Za-z0-9+/=]++(?=[\x20\t]*+(?:[\r\n\\\"']|\z)))?+)")
RULES = [
    # The value is what follows the sign; it needs six characters.
    Rule("assign", f"{_KEYS}{_SIGN}[A-Za-z0-9+/_.=-]+", (":", "="),
         lambda v: F.length(F.regexp_extract(v, f"^{_KEYS}{_SIGN}([A-Za-z0-9+/_.=-]+)$", 1)) >= 6),
    Rule("access", "AKIA[A-Z0-9]+", ("AKIA",), lambda v: F.length(v) >= 20),
    # A run of 24 is matched whole, and no part of a shorter run is.
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("pem", _PEM, ("PRIVATE KEY-----",), version=2),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", ("eyJ",)),
]
LEDGER = f"blob binary, rules array<string>, spans array<{SPAN}>"


def _blob(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan(texts: DataFrame, rules: list[Rule] = RULES, ledger: DataFrame | None = None, text_column: str = "text") -> DataFrame:
    """New rows for the ledger: the texts that some rule has not read yet.

    ``ledger`` holds the rows of earlier scans. A row lists the rules (kind and
    version) that have read the text ``blob`` and their spans. Append the result
    to the stored ledger. Null counts as an empty text.
    """
    blobs = (texts.select(_blob(F.col(text_column)).alias("blob"), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
             .groupBy("blob").agg(F.first("_text").alias("_text")))
    names = F.array(*(F.lit(r.name) for r in rules))
    if ledger is None:
        todo = blobs.withColumn("rules", names)
    else:
        seen = ledger.select("blob", F.explode("rules").alias("r")).groupBy("blob").agg(F.collect_set("r").alias("_seen"))
        todo = (blobs.join(seen, "blob", "left")
                .withColumn("rules", F.array_except(names, F.coalesce("_seen", F.array().cast("array<string>"))))
                .where(F.size("rules") > 0).drop("_seen"))
    found = with_spans(todo, rules, "_text", "spans", None if ledger is None else lambda r: F.array_contains("rules", r.name))
    return durable(found.select("blob", "rules", "spans"))


def scan_stored(texts: DataFrame, path: str, rules: list[Rule] = RULES, text_column: str = "text") -> DataFrame:
    """The ledger in the folder ``path``, after a scan of what it lacked.

    The folder is made by the first scan. Later ones add to it. It holds hashes of
    texts and places in them, never a secret.
    """
    spark = texts.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(path)
    ledger = spark.read.schema(LEDGER).parquet(path)
    scan(texts, rules, ledger, text_column).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def findings(texts: DataFrame, ledger: DataFrame, rules: list[Rule] = RULES, text_column: str = "text") -> DataFrame:
    """``texts`` with a column ``_spans``: what the rules in their present
    versions found in each text. A column of that name is replaced."""
    current = [r.name for r in rules]
    found = (ledger.where(F.size("spans") > 0)
             .select("blob", F.filter("spans", lambda s: F.exists("rules", lambda r: r.isin(current) & r.startswith(
                 F.concat(s["kind"], F.lit(":"))))).alias("_s"))
             .groupBy("blob").agg(without_repeats(F.flatten(F.collect_list("_s"))).alias("_spans")))
    same = _blob(F.col(f"t.{text_column}")) == F.col("f.blob")
    return (texts.drop("_spans").alias("t").join(small(found).alias("f"), same, "left")
            .select("t.*", F.coalesce("f._spans", no_spans()).alias("_spans")))


def mask_secrets(texts: DataFrame, text_column: str = "text") -> DataFrame:
    """All rows and columns of ``texts``, with a star for each character of a secret."""
    found = findings(texts, scan(texts, text_column=text_column), text_column=text_column)
    return found.withColumn(text_column, masked(F.col(text_column), F.col("_spans"))).select(*texts.columns)
