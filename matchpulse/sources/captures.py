"""Stored profile-page captures to post cards.

A visit is the snapshots of one profile read in a row: the captures sharing a
url and ``capture_id - snapshot_no`` (snapshot 0 is the first view, 1 and 2
follow each scroll). Fields are cut out of the HTML with Spark's regular
expression functions, so extraction runs in the JVM next to the scan.

Each capture is parsed where it is read (no shuffle of the HTML). The card
rows are then shuffled once, by visit, and every visit-level step (copies of a
capture, the visit's date and follower count, the scrolled-in repeat rule) is
a window over that one partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_BASE = "https://microblog.example/"

# Markup patterns; (?s) lets '.' cross line breaks inside an element.
CARD_RE = r'(?s)<article\b[^>]*\bdata-testid="tweet"[^>]*>.*?</article>'
TEXT_RE = r'(?s)<div\b[^>]*\bdata-testid="tweetText"[^>]*>(.*?)</div>'
TIME_RE = r'(?s)<time\b[^>]*?\bdatetime="([^"]*)"'
TIME_TAG_RE = r"<time\b"
HEADER_RE = r'(?s)<div\b[^>]*\bclass="(?:[^"]*\s)?p-hdr(?:\s[^"]*)?"[^>]*>(.*?)</div>'
HEADER_SPAN_RE = r'(?s)<span\b[^>]*\bclass="(?:[^"]*\s)?p-st(?:\s[^"]*)?"[^>]*>(.*?)</span>'
VIEWS_RE = (r'(?s)<div\b[^>]*\bclass="(?:[^"]*\s)?r-vw(?:\s[^"]*)?"[^>]*>(?:(?!</div>).)*?'
            r'<a\b[^>]*?\baria-label="([^"]*)"')


def _testid_div(testid: str) -> str:
    return rf'(?s)<div\b[^>]*\bdata-testid="{testid}"[^>]*>(.*?)</div>'


# Named character references decoded in text; '&amp;' goes last.
NAMED_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&nbsp;", " "),
                  ("&amp;", "&"))

_ENTITY_PIECES = r"&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};|&[a-zA-Z]+;|[^&]+|&"


def _first(text: Column, pattern: str, group: int = 1) -> Column:
    """First match of ``pattern``'s group, or null when there is none."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def decode_entities(c: Column) -> Column:
    """Decode character references (named and numeric) in HTML text."""
    def piece(p: Column) -> Column:
        dec = p.rlike(r"^&#[0-9]+;$")
        hexa = p.rlike(r"^&#[xX][0-9a-fA-F]+;$")
        code = (F.when(dec, F.regexp_extract(p, r"([0-9]+)", 1))
                .when(hexa, F.conv(F.regexp_extract(p, r"#[xX]([0-9a-fA-F]+)", 1), 16, 10)))
        char = F.decode(F.unhex(F.lpad(F.hex(code.cast("bigint")), 8, "0")), "UTF-32")
        named = None
        for ref, value in NAMED_ENTITIES:
            named = (F.when(p == ref, F.lit(value)) if named is None
                     else named.when(p == ref, F.lit(value)))
        return F.coalesce(F.when(dec | hexa, char), named, p)

    decoded = F.array_join(F.transform(F.regexp_extract_all(c, F.lit(_ENTITY_PIECES), 0), piece), "")
    return F.when(c.contains("&"), decoded).otherwise(c)


def element_text(inner_html: Column) -> Column:
    """Rendered text of an element: ``<br>`` as newline, tags removed, entities decoded."""
    with_breaks = F.regexp_replace(inner_html, r"(?i)<br\s*/?>", "\n")
    return decode_entities(F.regexp_replace(with_breaks, r"<[^>]*>", ""))


def card_fields(card: Column) -> dict[str, Column]:
    """Raw fields of one card; null when the element is absent, "" when empty."""
    text_html = _first(card, TEXT_RE)
    return {
        "tweet": element_text(text_html),
        "posting_time": _first(card, TIME_RE),
        "has_time": card.rlike(TIME_TAG_RE),
        "retweet": element_text(_first(card, _testid_div("retweet"))),
        "likes": element_text(_first(card, _testid_div("like"))),
        "replies": element_text(_first(card, _testid_div("reply"))),
        "card_views": element_text(_first(card, VIEWS_RE)),
    }


def capture_cards(captures: DataFrame) -> DataFrame:
    """One row per card of each capture (one row with null ``card`` for a
    capture without cards), with the capture's visit, header and views."""
    html = F.col("html")
    header = _first(html, HEADER_RE)
    per_capture = captures.select(
        "capture_id", "url", "snapshot_no", "fetched_at",
        (F.col("capture_id") - F.col("snapshot_no")).alias("visit_id"),
        header.isNotNull().alias("has_header"),
        element_text(F.get(F.regexp_extract_all(header, F.lit(HEADER_SPAN_RE), 1), 2)).alias("followers_text"),
        element_text(_first(html, VIEWS_RE)).alias("views"),
        F.regexp_extract_all(html, F.lit(CARD_RE), 0).alias("cards"),
    )
    exploded = per_capture.select(
        *[c for c in per_capture.columns if c != "cards"],
        F.posexplode_outer("cards").alias("card_pos", "card"))
    fields = card_fields(F.col("card"))
    with_fields = exploded.withColumns(fields)
    complete = (F.col("card").isNotNull() & F.col("tweet").isNotNull() & F.col("has_time")
                & F.col("retweet").isNotNull() & F.col("likes").isNotNull() & F.col("replies").isNotNull()
                & F.col("views").isNotNull())
    return with_fields.withColumn("complete", complete).drop("card")


def mark_kept(cards: DataFrame) -> DataFrame:
    """Visit-level columns and the ``kept`` flag, all from one shuffle by visit.

    * copies of a capture row (same capture_id) count once;
    * ``run_date``: UTC date of the visit's earliest fetch;
    * ``followers``: snapshot 0's third header span;
    * kept: every complete card of snapshot 0, repeats too; a complete card of
      a later snapshot only if no earlier card of the visit had the same text,
      where incomplete cards of snapshot 0 do not count as seen.
    """
    visit = ["url", "visit_id"]
    w_visit = Window.partitionBy(*visit)
    w_copy = Window.partitionBy(*visit, "capture_id", "card_pos").orderBy("fetched_at")
    deduped = (cards.withColumn("_copy", F.row_number().over(w_copy)).where("_copy = 1").drop("_copy"))
    s0 = F.col("snapshot_no") == 0
    recorder = F.col("tweet").isNotNull() & (F.col("complete") | ~s0)
    w_text = Window.partitionBy(*visit, "_rec_text").orderBy("snapshot_no", "card_pos", "capture_id")
    with_visit = deduped.withColumns({
        "first_fetch": F.min("fetched_at").over(w_visit),
        "followers": F.max(F.when(s0, F.col("followers_text"))).over(w_visit),
        "header_s0": F.max(s0 & F.col("has_header")).over(w_visit),
        "_rec_text": F.when(recorder, F.col("tweet")),
    })
    ranked = with_visit.withColumn(
        "_rn", F.when(F.col("_rec_text").isNotNull(), F.row_number().over(w_text)))
    kept = F.col("complete") & (s0 | (F.col("_rn") == 1))
    return (ranked.withColumn("kept", F.coalesce(kept, F.lit(False)))
            .withColumn("run_date", F.to_date("first_fetch"))
            .drop("_rec_text", "_rn"))


def club_of_url(clubs: DataFrame, base: str = PROFILE_BASE) -> DataFrame:
    """``(url, club)`` of the caller's club list: a small fixed-size table."""
    return (clubs.select(F.concat(F.lit(base), F.col("handle")).alias("url"), F.col("club"))
                       .where(F.col("url").isNotNull()))


RAW_TWEET_OUTPUT = ("club", "followers", "request_time", "posting_time", "tweet", "retweet", "likes",
                    "replies", "views", "run_date")


def visit_dates(captures: DataFrame, clubs: DataFrame, base: str = PROFILE_BASE) -> DataFrame:
    """Visits of listed clubs with their run date and last fetch; reads no HTML."""
    visit = captures.select("url", (F.col("capture_id") - F.col("snapshot_no")).alias("visit_id"), "fetched_at")
    return (visit.join(club_of_url(clubs, base), "url", "left_semi").groupBy("url", "visit_id")
            .agg(F.to_date(F.min("fetched_at")).alias("run_date"), F.max("fetched_at").alias("last_fetch")))


def fetched_on(days: Iterable[dt.date]) -> Column:
    """Whether a capture was fetched on one of ``days`` or at an unknown time,
    as ranges of time that reach the scan."""
    at, day, found = F.col("fetched_at"), dt.timedelta(days=1), F.col("fetched_at").isNull()
    first = last = None
    for d in [*sorted(days), None]:
        if last and d != last + day:
            found = found | ((at >= F.lit(dt.datetime.combine(first, dt.time()))) & (at < F.lit(dt.datetime.combine(last + day, dt.time()))))
            first = None
        first, last = first or d, d
    return found


def raw_tweets_from_captures(captures: DataFrame, clubs: DataFrame, base: str = PROFILE_BASE,
                             visits: DataFrame | None = None, views_scope: str = "page", more: tuple[str, ...] = ()) -> DataFrame:
    """Kept cards of visits whose url is a listed club's profile, as raw tweet
    rows; only of ``visits`` (``url``, ``visit_id``) if given. ``views`` is the first
    view count of the page, or with ``views_scope="card"`` the card's own. ``more``
    names further columns to keep, such as the visit's."""
    views = F.col({"page": "views", "card": "card_views"}[views_scope]).alias("views")
    cards = capture_cards(captures)
    if visits is not None:
        cards = cards.join(visits, ["url", "visit_id"], "left_semi")
    cards = mark_kept(cards).where("kept")
    labelled = cards.join(club_of_url(clubs, base), "url", "inner")
    return labelled.select(
        "club", "followers", F.col("fetched_at").alias("request_time"), "posting_time", "tweet",
        "retweet", "likes", "replies", views, "run_date", *more)


def visit_summary(captures: DataFrame, clubs: DataFrame, base: str = PROFILE_BASE) -> DataFrame:
    """One row per visit: club (null if unlisted), snapshots, cards, complete
    cards, kept cards, whether snapshot 0 had the header, first fetch."""
    cards = mark_kept(capture_cards(captures))
    per_visit = cards.groupBy("url", "visit_id").agg(
        F.count_distinct("snapshot_no").cast("int").alias("snapshots"),
        F.count("card_pos").alias("cards"),
        F.count_if(F.col("complete")).alias("complete_cards"),
        F.count_if(F.col("kept")).alias("kept"),
        F.coalesce(F.max("header_s0"), F.lit(False)).alias("has_header"),
        F.min("first_fetch").alias("first_fetch"))
    labelled = per_visit.join(club_of_url(clubs, base), "url", "left")
    kept = F.when(F.col("club").isNotNull(), F.col("kept")).otherwise(F.lit(0)).cast("bigint")
    return labelled.select("visit_id", "url", "club", "snapshots", "cards", "complete_cards",
                           kept.alias("kept"), "has_header", "first_fetch")
