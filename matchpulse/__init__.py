"""matchpulse: club social-media engagement next to player performance, on Spark.

The library turns stored profile-page captures and statistics API pages into
typed tables, scores post sentiment from a caller-supplied lexicon, joins posts
to players by club and run date, and keeps dated Parquet zones and CSV exports.
Every step is a ``DataFrame -> DataFrame`` function built from native Spark
expressions; the ``plans`` package wires them into jobs that read a folder of
Parquet tables.
"""

__version__ = "0.1.0"
