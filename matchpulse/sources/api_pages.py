"""Statistics API fetches: validation, latest usable page, player entries.

Payloads are parsed with ``from_json`` against a declared nested schema, never
with schema inference: an empty page would otherwise infer ``response`` as an
array of strings. A body that is not one JSON object is recognised with
``json_object_keys``, so a broken body is classified, not silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_I, _L, _S, _B = IntegerType(), LongType(), StringType(), BooleanType()

PLAYER = _struct(("id", _L), ("name", _S), ("firstname", _S), ("lastname", _S), ("age", _I),
                 ("birth", _struct(("date", _S), ("place", _S), ("country", _S))),
                 ("nationality", _S), ("height", _S), ("weight", _S), ("injured", _B), ("photo", _S))

STATISTICS = _struct(
    ("team", _struct(("id", _L), ("name", _S), ("logo", _S))),
    ("league", _struct(("id", _L), ("name", _S), ("country", _S), ("logo", _S), ("flag", _S), ("season", _I))),
    ("games", _struct(("appearences", _I), ("lineups", _I), ("minutes", _I), ("number", _I),
                      ("position", _S), ("rating", _S), ("captain", _B))),
    ("substitutes", _struct(("in", _I), ("out", _I), ("bench", _I))),
    ("shots", _struct(("total", _I), ("on", _I))),
    ("goals", _struct(("total", _I), ("conceded", _I), ("assists", _I), ("saves", _I))),
    ("passes", _struct(("total", _I), ("key", _I), ("accuracy", _I))),
    ("tackles", _struct(("total", _I), ("blocks", _I), ("interceptions", _I))),
    ("duels", _struct(("total", _I), ("won", _I))),
    ("dribbles", _struct(("attempts", _I), ("success", _I), ("past", _I))),
    ("fouls", _struct(("drawn", _I), ("committed", _I))),
    ("cards", _struct(("yellow", _I), ("yellowred", _I), ("red", _I))),
    ("penalty", _struct(("won", _I), ("commited", _I), ("scored", _I), ("missed", _I), ("saved", _I))),
)

# The response envelope. ``errors`` is kept as JSON text: it is an array when
# empty and an object on failure.
PAGE_SCHEMA = _struct(
    ("get", _S),
    ("parameters", _struct(("league", _S), ("page", _S), ("season", _S))),
    ("errors", _S),
    ("results", _I),
    ("paging", _struct(("current", _I), ("total", _I))),
    ("response", ArrayType(_struct(("player", PLAYER), ("statistics", ArrayType(STATISTICS))))),
)

VERDICTS = ("http_error", "not_json", "api_error", "wrong_request", "empty", "ok")


def is_json_object(payload: Column) -> Column:
    """True when the text is one complete JSON object."""
    body = F.trim(payload, F.lit(" \t\r\n"))
    return (F.json_object_keys(body).isNotNull()
            & body.startswith("{") & body.endswith("}"))


def parse_fetches(pages: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed envelope, null unless the body is one JSON object),
    ``verdict`` (first failing check, or "ok"), ``entries`` and ``run_date``
    (UTC date of the fetch)."""
    obj = is_json_object(F.col("payload"))
    doc = F.when(obj, F.from_json(F.col("payload"), PAGE_SCHEMA, {"mode": "PERMISSIVE"}))
    with_doc = pages.withColumn("doc", doc)
    d = F.col("doc")
    errors_empty = d["errors"].isin("[]", "{}")
    params = d["parameters"]
    wrong = ~(params["league"].eqNullSafe(F.col("league"))
              & params["page"].eqNullSafe(F.col("page").cast("string"))
              & params["season"].eqNullSafe(F.col("season")))
    empty = F.coalesce(F.size(d["response"]), F.lit(0)) == 0
    verdict = (F.when(F.col("http_status") != 200, F.lit("http_error"))
               .when(d.isNull(), F.lit("not_json"))
               .when(~F.coalesce(errors_empty, F.lit(False)), F.lit("api_error"))
               .when(wrong, F.lit("wrong_request"))
               .when(empty, F.lit("empty"))
               .otherwise(F.lit("ok")))
    entries = F.when(d.isNotNull(), F.coalesce(F.size(d["response"]), F.lit(0)))
    return with_doc.withColumns({
        "verdict": verdict,
        "entries": entries.cast("int"),
        "run_date": F.to_date(F.col("fetched_at")),
    })


def usable(parsed: DataFrame) -> Column:
    """A fetch counts when it is a 200 whose body is a JSON object with empty errors."""
    return ((F.col("http_status") == 200) & F.col("doc").isNotNull()
            & F.coalesce(F.col("doc")["errors"].isin("[]", "{}"), F.lit(False)))


PAGE_KEY = ("league", "season", "page", "run_date")


def latest_usable_pages(parsed: DataFrame, season: str | None = None) -> DataFrame:
    """Per league, season, page and UTC fetch date, the latest usable fetch.

    ``max_by`` aggregates map-side first, so a page fetched very many times
    is reduced in each task before the shuffle.
    """
    pages = parsed.where(usable(parsed))
    if season is not None:
        pages = pages.where(F.col("season") == season)
    order = F.struct("fetched_at", "fetch_id")
    best = F.max_by(F.struct("fetch_id", "fetched_at", "http_status", "doc"), order)
    return (pages.groupBy(*PAGE_KEY).agg(best.alias("_f"))
            .select(*PAGE_KEY, "_f.fetch_id", "_f.fetched_at", "_f.http_status", "_f.doc"))


def response_entries(pages: DataFrame) -> DataFrame:
    """One row per response element of each page: page key, ``player`` and ``statistics``."""
    return pages.select(*PAGE_KEY, F.inline(F.col("doc")["response"]))


def flatten_first_statistics(entries: DataFrame) -> DataFrame:
    """The 22 player columns from ``player`` and the first statistics entry."""
    s = F.get(F.col("statistics"), 0)
    p = F.col("player")
    cols = {
        "ID": p["id"], "name": p["name"], "club": s["team"]["name"], "position": s["games"]["position"],
        "taille": p["height"], "matchs": s["games"]["appearences"], "titulaire": s["games"]["lineups"],
        "minutes": s["games"]["minutes"], "note_moy": s["games"]["rating"], "buts": s["goals"]["total"],
        "penalty": s["penalty"]["scored"], "passe_de": s["goals"]["assists"],
        "dribbles_tentes": s["dribbles"]["attempts"], "dribbles_reussis": s["dribbles"]["success"],
        "tirs": s["shots"]["total"], "passes": s["passes"]["total"], "passes_cles": s["passes"]["key"],
        "contres": s["tackles"]["blocks"], "interceptions": s["tackles"]["interceptions"],
        "tacles": s["tackles"]["total"], "duels": s["duels"]["total"], "duels_gagnes": s["duels"]["won"],
    }
    return entries.select(*[c.alias(n) for n, c in cols.items()], "run_date")
