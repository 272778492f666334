"""Quality rules: a table of thresholds, compiled into one projection.

Every measure is a Spark SQL expression over the whole text, so the rules run
inside the JVM and need neither a shuffle nor a user function.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.tables import read_documents

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "was", "as", "on", "are", "this", "by", "from",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht",
    "le", "la", "les", "de", "des", "et", "du", "une", "un", "est", "que", "dans", "pour", "par", "sur", "pas",
    "el", "los", "las", "y", "en", "se", "del", "por", "con", "una", "su", "al", "lo", "como", "no", "es",
]


class Rule(NamedTuple):
    """A text passes when ``least <= measure <= most``; a bound of None is open."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: What every text must meet before the other rules count.
BASE_RULES = [
    Rule("long enough", "n_words", least=50),
    Rule("few repeated word triples", "100 * n_repeat_words / n_words", most=50),
]

#: Ratios are per word, or per line that has a word.
RULES = [
    Rule("mean word length", "word_chars / n_words", least=2, most=15),
    Rule("symbols", "n_symbols / n_words", most=0.1),
    Rule("stop words", "n_stop_words / n_words", least=0.02),
    Rule("repeated lines", "n_dup_lines / n_lines", most=0.5),
]


def text_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the measures of its column ``text``, all long and never null.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_stop_words``, ``n_lines`` (lines with a word), ``n_dup_lines`` (such
    lines equal to an earlier one) and ``n_repeat_words`` (words inside a
    window of three words that the text holds twice or more, the first time
    included).  A null text counts as one without words.  Columns of these
    names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    df = df.withColumn("_words", F.array_remove(F.split(body, WHITE_SPACE), ""))
    df = df.withColumn("_lines", F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    size = F.size("_words")
    windows = F.transform(F.slice("_words", 1, F.greatest(size - 2, F.lit(0))), lambda word, i: F.xxhash64(
        word, F.get("_words", i + 1), F.get("_words", i + 2)))
    df = df.withColumn("_windows", windows)
    measures = {
        "n_words": size.cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(STOP_WORDS))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.when(F.size(F.array_distinct("_windows")) == F.size("_windows"), 0)
        .otherwise(_covered_by_repeats(F.col("_windows"))).cast("long"),
    }
    # A generator of one row: filters on a measure stay above it. Below, Spark would
    # put the measures' whole expressions into the filter and split the text for every word.
    row = F.inline(F.array(F.struct(*[value.alias(name) for name, value in measures.items()])))
    others = [c for c in df.columns if c not in measures]
    return df.select(*others, row).drop("_words", "_lines", "_windows")


def _covered_by_repeats(windows: Column) -> Column:
    """Number of words inside windows whose hash occurs more than once."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(pairs: Column) -> Column:
        same = F.filter(pairs, lambda x, j: (x["h"] == F.get(pairs, j + 1)["h"])
                        | ((j > 0) & (x["h"] == F.get(pairs, F.greatest(j - 1, F.lit(0)))["h"])))
        return F.flatten(F.transform(same, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))

    # A one-element array binds the sorted windows to a name, so they are sorted once.
    return F.size(F.array_distinct(F.flatten(F.transform(F.array(ordered), starts))))


def passes(rules: list[Rule]) -> Column:
    """Whether a row with :func:`text_measures` meets all rules; false where a measure is undefined."""
    verdict = F.lit(True)
    for rule in rules:
        value = F.expr(f"try_divide({rule.measure.replace('/', ',')})" if "/" in rule.measure else rule.measure)
        if rule.least is not None:
            verdict = verdict & (value >= rule.least)
        if rule.most is not None:
            verdict = verdict & (value <= rule.most)
    return F.coalesce(verdict, F.lit(False))


def apply_quality_rules(df: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """``df`` with its measures, ``base_failed`` and ``kept``.

    Null, empty and short texts fail the base rules; equal texts get equal
    verdicts; an empty table gives an empty result.
    """
    measured = text_measures(df, text)
    return measured.withColumn("base_failed", ~passes(BASE_RULES)).withColumn(
        "kept", ~F.col("base_failed") & passes(rules))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures and the verdict of every document."""
    return apply_quality_rules(read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_lines")
