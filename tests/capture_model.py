"""A plain-Python model of capture extraction, used to check the Spark job.

It walks the markup with the standard library's HTML parser instead of
regular expressions, and applies the visit rules row by row.
"""

from __future__ import annotations

import html as htmllib
from html.parser import HTMLParser


class _Cards(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.cards, self.header_spans, self.views = [], [], []
        self._stack, self._card, self._field, self._buf = [], None, None, []
        self._in_header = 0
        self._in_span = False
        self._span_buf = []
        self._vw_depth = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        classes = (a.get("class") or "").split()
        self._stack.append(tag)
        if tag == "article" and a.get("data-testid") == "tweet":
            self._card = {"text": None, "time": None, "has_time": False, "retweet": None,
                          "like": None, "reply": None, "views": None}
        if tag == "div" and "p-hdr" in classes and self._in_header == 0:
            self._in_header = len(self._stack)
        if self._in_header and tag == "span" and "p-st" in classes:
            self._in_span, self._span_buf = True, []
        if tag == "div" and "r-vw" in classes:
            self._vw_depth = len(self._stack)
        if tag == "a" and self._vw_depth is not None and "aria-label" in a:
            self.views.append(htmllib.unescape(a["aria-label"]))
            if self._card is not None and self._card["views"] is None:
                self._card["views"] = self.views[-1]
        if self._card is not None:
            if tag == "time":
                self._card["has_time"] = True
                if self._card["time"] is None:
                    self._card["time"] = a.get("datetime")
            tid = a.get("data-testid")
            if tag == "div" and tid in ("tweetText", "retweet", "like", "reply") and self._field is None:
                self._field, self._buf, self._field_depth = tid, [], len(self._stack)
            if tag == "br" and self._field is not None:
                self._buf.append("\n")
        if tag == "br":
            self._stack.pop()

    def handle_endtag(self, tag):
        depth = len(self._stack)
        if self._field is not None and tag == "div" and depth == self._field_depth:
            key = "text" if self._field == "tweetText" else self._field
            if self._card.get(key) is None:
                self._card[key] = htmllib.unescape("".join(self._buf))
            self._field = None
        if tag == "span" and self._in_span:
            self.header_spans.append(htmllib.unescape("".join(self._span_buf)))
            self._in_span = False
        if tag == "div" and self._in_header == depth:
            self._in_header = 0
        if tag == "div" and self._vw_depth == depth:
            self._vw_depth = None
        if tag == "article" and self._card is not None:
            self.cards.append(self._card)
            self._card = None
        if self._stack:
            self._stack.pop()

    def handle_data(self, data):
        if self._field is not None:
            self._buf.append(data)
        if self._in_span:
            self._span_buf.append(data)

    def handle_entityref(self, name):
        self.handle_data(f"&{name};")

    def handle_charref(self, name):
        self.handle_data(f"&#{name};")


def parse_capture(html: str):
    p = _Cards()
    p.feed(html)
    return p


def raw_tweets(captures: list[dict], clubs: list[dict], base: str, views_scope: str = "page") -> list[tuple]:
    """Expected raw tweet rows for capture dicts and club dicts."""
    seen_ids, rows_by_visit = set(), {}
    for c in sorted(captures, key=lambda r: r["capture_id"]):
        if c["capture_id"] in seen_ids:
            continue
        seen_ids.add(c["capture_id"])
        rows_by_visit.setdefault((c["url"], c["capture_id"] - c["snapshot_no"]), []).append(c)
    club_of = {base + r["handle"]: r["club"] for r in clubs}
    out = []
    for (url, _vid), caps in rows_by_visit.items():
        if url not in club_of:
            continue
        fetched = [c["fetched_at"] for c in caps if c["fetched_at"] is not None]
        run_date = min(fetched).date() if fetched else None
        followers = None
        parsed = {c["capture_id"]: parse_capture(c["html"]) for c in caps}
        for c in caps:
            if c["snapshot_no"] == 0:
                spans = parsed[c["capture_id"]].header_spans
                followers = spans[2] if len(spans) > 2 else None
        seen = set()
        for c in sorted(caps, key=lambda r: r["snapshot_no"]):
            p = parsed[c["capture_id"]]
            views = p.views[0] if p.views else None
            for card in p.cards:
                complete = (card["text"] is not None and card["has_time"] and card["retweet"] is not None
                            and card["like"] is not None and card["reply"] is not None and views is not None)
                if c["snapshot_no"] == 0:
                    if complete:
                        seen.add(card["text"])
                        keep = True
                    else:
                        keep = False
                else:
                    if card["text"] is None:
                        keep = False
                    elif card["text"] in seen:
                        keep = False
                    else:
                        seen.add(card["text"])
                        keep = complete
                if keep:
                    out.append((club_of[url], followers, c["fetched_at"], card["time"], card["text"],
                                card["retweet"], card["like"], card["reply"],
                                card["views"] if views_scope == "card" else views, run_date))
    return out
