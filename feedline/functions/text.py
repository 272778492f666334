"""Small text and JSON column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


JSON_OPTIONS = {"maxStringLen": "2147483647", "allowSingleQuotes": "false"}


def col_(c) -> Column:
    """A column for a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Null for null or the empty string, else the value."""
    c = col_(c)
    return F.when(c == "", F.lit(None)).otherwise(c)


def last_token(name, sep: str = "-") -> Column:
    """Text after the last ``sep``; the whole text when there is none."""
    return F.substring_index(col_(name), sep, -1)


def is_json_object(text) -> Column:
    """Whether the whole text is one well-formed JSON object, of any size; false for null.

    JSON functions stop at the end of the first value.  Here the text is the
    first element of an array whose second is a hash of the text, so anything
    after the object would make the array another one.
    """
    text = col_(text)
    mark = F.xxhash64(text).cast("string")
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", JSON_OPTIONS)
    return F.coalesce(text.rlike(r"^\s*\{") & (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == mark), F.lit(False))


def json_fields(text, fields: str) -> Column:
    """The named ``fields`` (a schema in DDL form) of a text that is a JSON object, else null.

    Fields of type ``variant`` keep their JSON type.  Of a repeated key the last value counts, and keys are
    case-sensitive.
    """
    text = col_(text)
    return F.when(is_json_object(text), F.from_json(text, fields, JSON_OPTIONS))


def json_type(variant, path: str = "$") -> Column:
    """Variant type name at ``path`` (``STRING``, ``BIGINT``, ``VOID``...), null when absent."""
    return F.schema_of_variant(F.try_variant_get(col_(variant), path, "variant"))


def json_text(variant, path: str = "$") -> Column:
    """The string at ``path`` of a variant, null if there is none or it is no string."""
    return F.when(json_type(variant, path) == "STRING", F.try_variant_get(col_(variant), path, "string"))


def json_list(variant) -> Column:
    """The elements of a variant that is an array, as variants, else null."""
    return F.try_variant_get(col_(variant), "$", "array<variant>")
