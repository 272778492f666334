"""Naming rules: raw tables, destination tables, slugs, links and schemas.

All rules are native Column expressions, so they run inside whole-stage code
generation over whole tables.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedline.functions.text import blank_to_null, col_, last_token

# ---------------------------------------------------------------- raw tables


def table_prefix(feed_name) -> Column:
    """Destination table prefix of a feed: its last ``-`` token plus ``_``, case kept."""
    return F.concat(last_token(feed_name), F.lit("_"))


def raw_table(feed_name, stream: str = "items") -> Column:
    """Raw table a feed loads into: prefix plus the stream name."""
    return F.concat(table_prefix(feed_name), F.lit(stream))


# ----------------------------------------------------- destination tables


def table_fqn(project, dataset, prefix, name, object_name, prefer: str = "name") -> Column:
    """``project.dataset.<prefix><base>`` of one stream.

    A null prefix counts as empty.  ``base`` is the stream name unless it is
    null or empty, then the destination object name; ``prefer="object"``
    swaps the order.  Null when both names are missing or the destination
    project or dataset is unknown.
    """
    first, second = (name, object_name) if prefer == "name" else (object_name, name)
    base = F.coalesce(blank_to_null(first), blank_to_null(second))
    return F.concat(
        col_(project), F.lit("."), col_(dataset), F.lit("."),
        F.coalesce(col_(prefix), F.lit("")), base,
    )


def stream_table_name(prefix, name, object_name) -> Column:
    """Table name of a stream without project and dataset."""
    base = F.coalesce(blank_to_null(name), blank_to_null(object_name))
    return F.concat(F.coalesce(col_(prefix), F.lit("")), base)


# ------------------------------------------------------------------- slugs


def _latin_folding() -> tuple[str, str]:
    """Latin letters with diacritics and their base letters, from Unicode decomposition."""
    src, dst = [], []
    for cp in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    # Letters whose diacritic is a stroke have no decomposition.
    strokes_from, strokes_to = "ØøĐđŁłĦħŦŧƀƗɨ", "OoDdLlHhTtbIi"
    # Combining marks have no counterpart, so translate() drops them.
    marks = "".join(map(chr, range(0x0300, 0x0370)))
    return "".join(src) + strokes_from + marks, "".join(dst) + strokes_to


_FOLD_FROM, _FOLD_TO = _latin_folding()


def fold_accents(text) -> Column:
    """Replace Latin letters with diacritics by their base letter (é to e, Ø to O)."""
    return F.translate(col_(text), _FOLD_FROM, _FOLD_TO)


def workspace_slug(name) -> Column:
    """Lower-case, hyphen-separated slug of a workspace name.

    Accents are folded, the text lower-cased, every run of characters other
    than ``a-z0-9`` becomes one ``-``, and edge hyphens are removed:
    ``' A  Lab / Ops '`` gives ``a-lab-ops``.
    """
    lowered = F.lower(fold_accents(name))
    hyphened = F.regexp_replace(lowered, "[^a-z0-9]+", "-")
    return F.regexp_replace(hyphened, "^-+|-+$", "")


# ------------------------------------------------------------------- links

_ORIGIN = r"^([A-Za-z][A-Za-z0-9+.\-]*)://(?:[^/?#]*@)?([^/?#]*)"


def url_origin(url) -> Column:
    """``scheme://host[:port]`` of a URL; user info and path dropped, null if not a URL."""
    u = col_(url)
    ok = u.rlike(_ORIGIN)
    return F.when(ok, F.concat(F.regexp_extract(u, _ORIGIN, 1), F.lit("://"), F.regexp_extract(u, _ORIGIN, 2)))


def connection_url(base, workspace_id, connection_id, origin: bool = True) -> Column:
    """UI link of a sync connection.

    With ``origin=True`` only the server's origin is kept (the connector's
    rule); otherwise the base URL is used as given.
    """
    root = url_origin(base) if origin else col_(base)
    return F.concat(root, F.lit("/workspaces/"), col_(workspace_id), F.lit("/connections/"), col_(connection_id))


def source_url(path, repo: str, branch: str = "master", subdir: str = "dbt/") -> Column:
    """Link to a model's file: ``<repo>/blob/<branch>/<subdir><path>``."""
    return F.concat(F.lit(repo), F.lit("/blob/"), F.lit(branch), F.lit("/"), F.lit(subdir), col_(path))


# ------------------------------------------------------------------ schemas

PRODUCTION_TARGET = "prod"
DEV_PREFIX = "tmp_"


def env_prefix(target) -> Column:
    """``''`` for the production target (exactly ``prod``), ``tmp_`` for any other."""
    return F.when(col_(target).eqNullSafe(PRODUCTION_TARGET), F.lit("")).otherwise(F.lit(DEV_PREFIX))


def layer_schema(layer, target_dataset, staging_dataset) -> Column:
    """Target dataset for ``core``; otherwise the staging override or ``stg_<target>``."""
    return F.when(col_(layer).eqNullSafe("core"), col_(target_dataset)).otherwise(
        F.coalesce(col_(staging_dataset), F.concat(F.lit("stg_"), col_(target_dataset)))
    )


def resolved_schema(target, layer, target_dataset, staging_dataset) -> Column:
    """Environment prefix followed by the layer schema."""
    return F.concat(env_prefix(target), layer_schema(layer, target_dataset, staging_dataset))


def schema_override(custom, default) -> Column:
    """A custom schema, trimmed of white space, replaces the default; only null falls back."""
    c = col_(custom)
    return F.when(c.isNotNull(), F.regexp_replace(c, r"^\s+|\s+$", "")).otherwise(col_(default))
