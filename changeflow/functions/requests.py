"""Collected HTTP requests: path and form-encoded query parameters."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_path(url: Column) -> Column:
    """The url before the first '?'."""
    return F.substring_index(url, "?", 1)


def url_query(url: Column) -> Column:
    """The url after the first '?', or null when there is none."""
    pos = F.instr(url, "?")
    return F.when(pos > 0, F.substring(url, pos + 1, F.length(url)))


def _param_regex(name: str) -> str:
    return f"(?:^|&){re.escape(name)}(?:=([^&]*))?(?:&|$)"


def has_param(query: Column, name: str) -> Column:
    return F.coalesce(query.rlike(_param_regex(name)), F.lit(False))


def param(query: Column, name: str) -> Column:
    """First value of a form parameter, decoded ('+' is a space, %XX is UTF-8).

    A parameter given without '=' or with nothing after it is ''; an absent
    one is null; a value whose percent escapes can't be decoded stays as it was sent.
    """
    raw = F.regexp_extract(query, _param_regex(name), 1)
    return F.when(has_param(query, name), F.coalesce(F.try_url_decode(raw), raw))


def int32_text(text: Column) -> Column:
    """The text as an int when it is exactly a 32-bit integer (no spaces), else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))
