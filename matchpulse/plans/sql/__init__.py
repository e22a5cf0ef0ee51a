"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``.sql`` file computes one result over the input tables registered as
views under their own names. ``{name}`` in a file is replaced by the text of
``name.sql``, so shared steps (typed tweets, sentiment, formatted rows) are
written once.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")

# Placeholders that stand for a file under another name.
_ALIASES = {
    "typed": "typed_tweets",
    "sentiment": "tweet_sentiment",
    "tweets": "formatted_tweets",
    "players": "formatted_players",
    "posts": "latest_post_counts",
}


def _raw(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def sql(name: str) -> str:
    """The full text of ``name.sql`` with its placeholders expanded."""
    if name == "tweets_distinct":
        return sql("formatted_tweets").replace(
            "FROM tweet_snapshots", "FROM (SELECT DISTINCT * FROM tweet_snapshots) AS tweet_snapshots")

    def expand(match: re.Match) -> str:
        part = match.group(1)
        return sql(_ALIASES.get(part, part))

    text = "\n".join(line for line in _raw(name).splitlines() if not line.startswith("--"))
    return _PLACEHOLDER.sub(expand, text)
