"""Column tests on models: ``not_null`` and ``unique``.

A test yields its failing rows; ``run_tests`` evaluates a rule list into one
result row per rule.  All ``not_null`` checks of a model share one scan (one
aggregate of ``count_if``), and ``unique`` counts duplicated values with a
partial aggregate, so a hot key is combined on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"

# The declared tests of the article models: not_null on four columns, unique on uid.
ARTICLE_TESTS = [
    (model, column, test)
    for model in ("stg_hot_articles", "stg_newest_articles", "dim_articles")
    for column, test in (("uid", NOT_NULL), ("uid", UNIQUE), ("title", NOT_NULL), ("username", NOT_NULL), ("url", NOT_NULL))
]


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null (the empty string is a value)."""
    return df.filter(F.col(column).isNull())


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Each non-null value held by more than one row, with its number of rows."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def failing_rows(models: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """``not_null`` failures of every model and column, with the model row."""
    out = None
    for name, df in models.items():
        for c in columns:
            part = not_null_failures(df, c).select(F.lit(name).alias("model"), F.lit(c).alias("column_name"), *df.columns)
            out = part if out is None else out.unionByName(part)
    return out


def article_null_rows(staged: DataFrame, distinct_rows: DataFrame, columns: list[str]) -> DataFrame:
    """``not_null`` failures of the three article models from one scan of the raw items.

    Each model row with any tested column null is expanded into one row per
    null column; the staging rows come from the tagged staging set and the
    dimension's rows from its distinct rows.
    """
    def expand(df: DataFrame, model) -> DataFrame:
        any_null = F.lit(False)
        for c in columns:
            any_null = any_null | F.col(c).isNull()
        nulls = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull())
        return df.filter(any_null).select(model.alias("model"), F.explode(nulls).alias("column_name"), *ARTICLE_ROW)

    staging = expand(staged, F.col("model"))
    dim = expand(distinct_rows, F.lit("dim_articles"))
    return staging.unionByName(dim)


ARTICLE_ROW = ["uid", "title", "username", "url", "redirect_url", "published_at"]


def duplicated_values(models: dict[str, DataFrame], column: str) -> DataFrame:
    """``unique`` failures of every model: each value held by more than one row, with its count."""
    out = None
    for name, df in models.items():
        part = unique_failures(df, column).select(F.lit(name).alias("model"), F.col(column), "occurrences")
        out = part if out is None else out.unionByName(part)
    return out


def run_tests(models: dict[str, DataFrame], rules: list[tuple[str, str, str]]) -> DataFrame:
    """One ``(model, column_name, test, failures, status)`` row per rule.

    ``failures`` is the number of null rows for ``not_null`` and the number
    of duplicated values for ``unique``.  Results are returned whether or not
    tests fail; the caller decides what failing blocks.
    """
    parts = []
    for name, df in models.items():
        mine = [r for r in rules if r[0] == name]
        nn = [c for _, c, t in mine if t == NOT_NULL]
        if nn:
            counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in nn])
            stacked = counts.select(
                F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in nn])).alias("r")
            ).select(F.lit(name).alias("model"), "r.column_name", F.lit(NOT_NULL).alias("test"), "r.failures")
            parts.append(stacked)
        for c in [c for _, c, t in mine if t == UNIQUE]:
            dup = unique_failures(df, c).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(dup.select(F.lit(name).alias("model"), F.lit(c).alias("column_name"), F.lit(UNIQUE).alias("test"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


ARTICLE_MODELS = {"stg_hot_articles": "hot_rows", "stg_newest_articles": "newest_rows", "dim_articles": "dim_rows"}
ARTICLE_NOT_NULL = ["uid", "title", "username", "url"]


def article_uid_counts(distinct_rows: DataFrame) -> DataFrame:
    """Per ``uid``: rows in each article model, and rows with each tested column null.

    Input is the dimension's distinct rows with their staging multiplicities,
    so all three models are counted from one grouping.
    """
    aggs = [F.count(F.lit(1)).alias("dim_rows")]
    aggs += [F.sum(c).alias(c) for c in ("hot_rows", "newest_rows")]
    for model, n in ARTICLE_MODELS.items():
        weight = F.lit(1) if n == "dim_rows" else F.col(n)
        for c in ARTICLE_NOT_NULL:
            if c != "uid":
                aggs.append(F.sum(F.when(F.col(c).isNull(), weight).otherwise(0)).alias(f"{model}__{c}"))
    return distinct_rows.groupBy("uid").agg(*aggs)


def article_test_results(distinct_rows: DataFrame) -> DataFrame:
    """The fifteen article tests from one scan of the raw items.

    Same result as ``run_tests`` over the three models, but the raw table is
    read once and aggregated twice (by row, then by ``uid``) instead of once
    per model and test.
    """
    per_uid = article_uid_counts(distinct_rows)
    values = []
    for model, n in ARTICLE_MODELS.items():
        for c in ARTICLE_NOT_NULL:
            if c == "uid":
                fail = F.sum(F.when(F.col("uid").isNull(), F.col(n)).otherwise(0))
            else:
                fail = F.sum(F.col(f"{model}__{c}"))
            values.append(F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"), F.lit(NOT_NULL).alias("test"),
                                   F.coalesce(fail, F.lit(0)).cast("bigint").alias("failures")))
        dup = F.count_if(F.col("uid").isNotNull() & (F.col(n) > 1))
        values.append(F.struct(F.lit(model).alias("model"), F.lit("uid").alias("column_name"), F.lit(UNIQUE).alias("test"),
                               dup.cast("bigint").alias("failures")))
    return (
        per_uid.agg(F.array(*values).alias("r"))
        .select(F.inline("r"))
        .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
    )


def article_duplicates(distinct_rows: DataFrame) -> DataFrame:
    """``(model, uid, occurrences)`` for every uid held by more than one row of a model."""
    per_uid = article_uid_counts(distinct_rows).filter(F.col("uid").isNotNull())
    per_model = per_uid.select(
        "uid",
        F.inline(F.array(*[F.struct(F.lit(m).alias("model"), F.col(n).cast("bigint").alias("occurrences"))
                           for m, n in ARTICLE_MODELS.items()])),
    )
    return per_model.filter(F.col("occurrences") > 1).select("model", "uid", "occurrences")
