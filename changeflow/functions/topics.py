"""Topic names of change feeds: ``server.database.table[.more]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def topic_parts(topic: Column | str) -> Column:
    return F.split(F.col(topic) if isinstance(topic, str) else topic, r"\.")


def topic_database(topic: Column | str = "topic") -> Column:
    """Second part of the topic, null when the topic has fewer than three parts."""
    parts = topic_parts(topic)
    return F.when(F.size(parts) >= 3, F.get(parts, 1))


def topic_table(topic: Column | str = "topic") -> Column:
    """Third part of the topic; parts after the third are ignored."""
    parts = topic_parts(topic)
    return F.when(F.size(parts) >= 3, F.get(parts, 2))


def topic_is_valid(topic: Column | str = "topic") -> Column:
    """A change topic needs at least three '.'-separated parts."""
    return F.coalesce(F.size(topic_parts(topic)) >= 3, F.lit(False))


def full_match(name: Column, patterns: list[str]) -> Column:
    """True when ``name`` matches one of the regular expressions as a whole, case-sensitively."""
    if not patterns:
        return F.lit(False)
    anchored = "|".join(f"(?:{p})" for p in patterns)
    return F.coalesce(name.rlike(rf"^(?:{anchored})\z"), F.lit(False))
