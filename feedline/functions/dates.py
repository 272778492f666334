"""Dates written in feed items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedline.functions.text import col_


def rss_instant(text) -> Column:
    """The instant an item's ``pubDate`` text names, or null when it names none.

    Reads RFC 822 dates (``Mon, 05 Jan 2026 10:01:03 +0000``, also with
    ``GMT`` or ``UTC``) and ISO-8601 instants (``2026-01-31T06:41:52Z`` or with
    an offset).  The weekday is dropped before parsing, since it adds nothing
    and cannot be parsed strictly.
    """
    t = F.trim(col_(text))
    rfc = F.regexp_replace(F.regexp_replace(t, r"^[A-Za-z]{3},\s*", ""), r"\s(GMT|UTC|Z)$", " +0000")
    return F.coalesce(
        F.try_to_timestamp(rfc, F.lit("d MMM yyyy HH:mm:ss Z")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )
