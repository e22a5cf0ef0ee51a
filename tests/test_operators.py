"""Operators on small rows built here, checked against hand results or a brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import pytest
from pyspark.sql import functions as F

from matchpulse.functions.sentiment import score_tweet_sentiment, with_sentiment
from matchpulse.operators import graph
from matchpulse.operators import players as pl
from matchpulse.operators.similarity import candidate_pairs, near_duplicates, word_sets
from matchpulse.operators.skew import top_k_per_group
from matchpulse.sources import captures as cap
from matchpulse.sources.tables import  PLAYER_SNAPSHOTS


def test_sentiment_rules(spark):
    lexicon = spark.createDataFrame([("good", 1.9), ("Good ", 2.1), ("bad", -1.3), ("meh", None), ("bad", None)],
                                    "token string, valence double")
    tweets = spark.createDataFrame([("Good!",), ("not a good day",), ("nothing here",), ("",), (None,),
                                    ("no, no, no... and then it was GOOD",)], "tweet string")
    got = {r.tweet: r.sentiment for r in score_tweet_sentiment(tweets, lexicon).collect()}
    s = 2.0
    assert got["Good!"] == round(s / math.sqrt(s * s + 15), 4)
    s = -0.74 * 2.0
    assert got["not a good day"] == round(s / math.sqrt(s * s + 15), 4)
    assert got["nothing here"] == 0.0 and got[""] == 0.0
    assert None not in got
    # The negators sit more than three tokens before "good".
    assert got["no, no, no... and then it was GOOD"] == round(2.0 / math.sqrt(4.0 + 15), 4)


def test_posts_are_scored_where_they_lie(spark):
    lexicon = spark.createDataFrame([("good", 2.0)], "token string, valence double")
    raw = spark.createDataFrame([("X", text) for text in ("Good!", "Good!", "never\u2003so good", None)], "club string, tweet string")
    rows = with_sentiment(raw, lexicon)
    plus, minus = (round(s / math.sqrt(s * s + 15), 4) for s in (2.0, -0.74 * 2.0))
    assert [r.sentiment for r in rows.collect()] == [plus, plus, minus, None]
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()


def _players(spark, rows):
    return spark.createDataFrame(rows, PLAYER_SNAPSHOTS)


def test_zero_fill_and_format(spark):
    day = dt.date(2026, 9, 1)
    base = [None] * 22
    active = list(base)
    active[0:6] = [1, "A. Keeper", "X", "Goalkeeper", "184 cm", 6]
    active[9], active[11] = 3, None
    idle = list(base)
    idle[0:6] = [2, None, "X", None, None, 0]
    df = pl.format_players(_players(spark, [(*active, day), (*idle, day)]))
    rows = df.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.taille, r.note_moy, r.passe_de, r.ratio_but, r.decisive) == (184, 0.0, 0, 0.5, 3)


def _card(text, complete=True):
    parts = [f'<article data-testid="tweet">']
    if text is not None:
        parts.append(f'<div data-testid="tweetText"><span>{text}</span></div>')
    parts.append('<a><time datetime="2026-09-01T10:00:00.000Z">x</time></a>')
    parts.append('<div data-testid="reply"><span>1</span></div><div data-testid="retweet"><span>2</span></div>')
    if complete:
        parts.append('<div data-testid="like"><span>3</span></div>')
    parts.append("</article>")
    return "".join(parts)


def _page(cards, header=True):
    head = ('<div class="c p-hdr"><span class="p-st">Club</span><span class="p-st">@h</span>'
            '<span class="p-st">1.2M</span></div>') if header else ""
    views = '<div class="r-vw"><a href="/x" aria-label="15 Views. View post analytics">s</a></div>'
    return f"<html><body>{head}{''.join(cards)}{views}</body></html>"


def test_scrolled_repeats_rule(spark):
    """Snapshot 0 keeps repeats; later snapshots keep unseen texts; an
    incomplete later card blocks its text; snapshot-0 incomplete cards do not."""
    snaps = {
        0: [_card("a"), _card("a"), _card("b", complete=False)],
        1: [_card("a"), _card("b"), _card("c", complete=False)],
        2: [_card("c"), _card("d"), _card("d"), _card(None, complete=False)],
    }
    t0 = dt.datetime(2026, 9, 1, 23, 59, 58)
    rows = [(100 + n, "https://microblog.example/X", n, t0 + dt.timedelta(seconds=3 * n), _page(cards))
            for n, cards in snaps.items()]
    rows.append(rows[1])  # a copy of a capture row changes nothing
    rows.append((200, "https://microblog.example/Y", 0, t0, _page([_card("a")])))
    captures = spark.createDataFrame(rows, "capture_id long, url string, snapshot_no int, fetched_at timestamp, html string")
    clubs = spark.createDataFrame([(1, "X", "X", 1, "c"), (2, "Y", "Y", 1, "c")],
                                  "club_id long, club string, handle string, league_id int, country string")
    out = cap.raw_tweets_from_captures(captures, clubs).collect()
    kept = sorted((r.club, r.tweet) for r in out)
    assert kept == [("X", "a"), ("X", "a"), ("X", "b"), ("X", "d"), ("Y", "a")]
    assert {r.followers for r in out} == {"1.2M"}
    assert {r.run_date for r in out} == {dt.date(2026, 9, 1)}
    assert {r.views for r in out} == {"15 Views. View post analytics"}


def test_top_k_matches_full_sort(spark):
    rows = [("g1" if i % 3 else "hot", i % 7, f"t{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v int, t string")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("t").asc()], 4, splits=5)
    got = sorted((r.g, r["rank"], r.t) for r in got.collect())
    want = []
    for g in {"g1", "hot"}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:4]
        want += [(g, i + 1, r[2]) for i, r in enumerate(members)]
    assert got == sorted(want)


def test_near_duplicates_against_brute_force(spark):
    base = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    texts = [" ".join(base), " ".join(base[:-1] + ["lambda"]), " ".join(base[:6]),
             " ".join(reversed(base)), " ".join(base[1:] + base[:1]), "one two three four five", "one two three four six", "a b"]
    df = spark.createDataFrame([(t,) for t in texts], "tweet string")
    got = {(r.tweet_a, r.tweet_b): r.jaccard for r in near_duplicates(df).collect()}
    want = {}
    for x, y in itertools.combinations(sorted(set(texts)), 2):
        a, b = set(x.split()), set(y.split())
        if len(a) >= 5 and len(b) >= 5 and len(a & b) / len(a | b) >= 0.8:
            want[(x, y)] = len(a & b) / len(a | b)
    assert set(got) == set(want), (sorted(got), sorted(want))
    assert got == pytest.approx(want)


def test_texts_that_share_common_words_are_no_candidates(spark):
    """Made-up texts: all share six words of twelve, and only the last two are alike."""
    texts = [" ".join(["the", "match", "was", "great", "for", "us", *(f"w{i}x{k}" for k in range(6))]) for i in range(200)]
    texts.append(texts[-1].replace("x5", "y5"))
    sets = word_sets(spark.createDataFrame([(t,) for t in texts], "tweet string"))
    met = candidate_pairs(sets, 0.8, 20, 5).join(sets.select(F.col("set_id").alias("a"), "tweet"), "a").collect()
    assert len(met) < 20 and {r.tweet for r in met} & set(texts[-2:])


def test_components_and_pagerank(spark):
    edges = spark.createDataFrame([("A", "B"), ("B", "C"), ("D", "E")], "a string, b string")
    comps = {r.club: (r.component, r.size) for r in graph.connected_components(edges).collect()}
    assert comps == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 2), "E": ("D", 2)}

    moves = [("A", "B", 1.0), ("B", "C", 1.0), ("C", "A", 1.0), ("A", "C", 1.0), ("D", "C", 1.0)]
    scores = {r.club: r.score for r in graph.pagerank(
        spark.createDataFrame(moves, "src string, dst string, weight double")).collect()}
    nodes = sorted({m[0] for m in moves} | {m[1] for m in moves})
    out = {n: sum(w for s, _, w in moves if s == n) for n in nodes}
    x = {n: 1 / len(nodes) for n in nodes}
    for _ in range(500):
        dangling = sum(x[n] for n in nodes if out[n] == 0)
        x = {n: 0.15 / len(nodes) + 0.85 * (dangling / len(nodes)
                                             + sum(x[s] * w / out[s] for s, d, w in moves if d == n))
             for n in nodes}
    assert scores == pytest.approx(x, abs=1e-8)
    assert sum(scores.values()) == pytest.approx(1.0)


def test_extending_spells_equals_rebuilding(spark):
    from matchpulse.operators import player_history as ph

    d = [dt.date(2026, 9, 1) + dt.timedelta(days=7 * i) for i in range(6)]
    clubs = {1: ["A", "A", "B", "B", "A", "A"], 2: ["C", "C", "C", "C", "C", "D"], 3: ["E", "E", "E", "F", "F", "F"]}
    rows = [(pid, day, club) for pid, seq in clubs.items() for day, club in zip(d, seq)]
    days = spark.createDataFrame(rows, "ID long, run_date date, club string")
    whole = sorted(tuple(r) for r in ph.club_spells(days).collect())
    for cut in range(1, 6):
        first = ph.club_spells(days.where(F.col("run_date") < F.lit(d[cut])))
        extended = ph.extend_spells(first, days.where(F.col("run_date") >= F.lit(d[cut])))
        assert sorted(tuple(r) for r in extended.collect()) == whole


def test_tag_counts_by_hand(spark):
    from matchpulse.operators.text_stats import tag_counts, word_frequencies

    posts = spark.createDataFrame(
        [("X", "Go #Reds! #reds"), ("X", "@Rival, see #REDS."), ("X", "# alone #"), ("X", "x#notatag"),
         ("Y", "Straße #STRASSE"), ("Y", None)], "club string, tweet string")
    got = {(r.club, r.kind, r.tag): (r.posts, r.uses) for r in tag_counts(posts).collect()}
    assert got == {("X", "hashtag", "reds"): (2, 3), ("X", "mention", "rival"): (1, 1),
                   ("Y", "hashtag", "strasse"): (1, 1)}
    words = {r.token: (r.posts, r.occurrences) for r in word_frequencies(posts).collect()}
    # Tokens drop punctuation at both ends, so "#Reds!" is the word "reds".
    assert words["reds"] == (2, 3) and words["go"] == (1, 1) and "" not in words


def test_bursts_against_a_walk_over_sorted_posts(spark):
    from matchpulse.operators.posts import bursts

    start, minutes = dt.datetime(2026, 9, 1, 22, 30), [0, 0, 59, 119, 180, 241, 300, 1000, 1060, 1121]
    posts = [("X", start + dt.timedelta(minutes=m)) for m in minutes] + [("Y", start)]
    want = []
    for club, at in sorted(posts):
        if want and want[-1][0] == club and at - want[-1][2] <= dt.timedelta(hours=1):
            want[-1][2:] = [at, want[-1][3] + 1]
        else:
            want.append([club, at, at, 1])
    got = bursts(spark.createDataFrame(posts, "club string, posting_time timestamp")).collect()
    assert sorted(list(r) for r in got) == want


def test_sample_takes_the_same_exact_share_of_each_club(spark):
    from matchpulse.operators.posts import sample_posts

    sizes = {"big": 1250, "small": 3, "mid": 149}
    at = dt.datetime(2026, 9, 1)
    posts = spark.createDataFrame([(c, at, f"{c} {i}", i) for c, n in sizes.items() for i in range(n)],
                                  "club string, posting_time timestamp, tweet string, likes long")
    draw = lambda seed: sorted(tuple(r) for r in sample_posts(posts, seed).collect())
    first = draw(1)
    assert first == draw(1) != draw(2)
    assert len(set(first)) == len(first)
    assert {c: sum(r[0] == c for r in first) for c in sizes} == {"big": 13, "small": 1, "mid": 1}
