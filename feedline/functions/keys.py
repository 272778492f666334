"""Surrogate keys for article rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedline.functions.text import col_

# Text hashed in place of a null key part, so null keys are stable and distinct
# from every real value.
NULL_KEY_SENTINEL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols, null: str = NULL_KEY_SENTINEL) -> Column:
    """Lower-case hex MD5 of the key columns cast to text and joined by ``-``.

    A null part is replaced by ``null``.  One column hashes as itself, so the
    key of a guid is the MD5 of the guid's UTF-8 bytes.
    """
    parts = [F.coalesce(col_(c).cast("string"), F.lit(null)) for c in cols]
    text = parts[0] if len(parts) == 1 else F.concat_ws("-", *parts)
    return F.md5(text)
