"""Hashmark: a Spark warehouse for American-football play-by-play, built from dated source snapshots."""

__version__ = "0.1.0"
