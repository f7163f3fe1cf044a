"""Series metadata: word search, and clean-up rules that let untidy series load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrastar.specs import PRODUCTION

TEXTS = ["indicator_name", "short_definition", "long_definition"]


def words_of(text: Column) -> Column:
    """The longest runs of letters and decimal digits, in lower case."""
    found = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.transform(found, lambda word: F.lower(word))


def search_series(series: DataFrame, query: str) -> DataFrame:
    """Series whose name or definitions hold a word of ``query``, scored by BM25.

    Rare words count more, repeated ones ever less, and long texts are discounted. Rows of one
    series that differ in these texts are read as one text.
    """
    spark = series.sparkSession
    asked = sorted(set(spark.range(1).select(words_of(F.lit(query)).alias("w")).first()["w"]))
    texts = series.select("series_code", *[F.coalesce(c, F.lit("")).alias(c) for c in TEXTS]).distinct()
    words = texts.withColumn("words", words_of(F.concat_ws("\n", *TEXTS)))
    # Removing a word from the list leaves the others: the difference in size is its frequency.
    counts = [F.sum(F.size("words") - F.size(F.array_remove("words", word))).alias(f"f{i}")
              for i, word in enumerate(asked)]
    found = words.groupBy("series_code").agg(F.sum(F.size("words")).alias("length"), *counts)
    held = [F.count_if(F.col(f"f{i}") > 0).alias(f"n{i}") for i in range(len(asked))]
    totals = found.agg(F.count(F.lit(1)).alias("series"), F.avg("length").alias("length"), *held).first()
    score, matched = F.lit(0.0), F.lit(0)
    for i in range(len(asked)):
        n, f = totals[f"n{i}"], F.col(f"f{i}")
        rarity = F.log(F.lit(1 + (totals["series"] - n + 0.5) / (n + 0.5)))
        weight = 2.2 * f / (f + 0.3 + 0.9 * F.col("length") / F.lit(totals["length"] or 1.0))
        score = score + F.when(f > 0, rarity * weight).otherwise(0.0)
        matched = matched + (f > 0).cast("int")
    names = series.groupBy("series_code").agg(F.min("indicator_name").alias("indicator_name"))
    return (found.select("series_code", matched.alias("matched_words"), score.alias("score"))
            .where("matched_words > 0").join(names, "series_code")
            .select("series_code", "indicator_name", "matched_words", "score"))


@dataclass
class CleanedSeries:
    """``rows`` fit the series dimension, ``rejected`` names each broken rule of the others, and
    ``changes`` counts the rows that each clean-up rule changed."""
    rows: DataFrame
    rejected: DataFrame
    changes: DataFrame


def clean_series(series: DataFrame) -> CleanedSeries:
    """Tidy series metadata for the series dimension.

    Codes lose outer spaces, periodicity becomes lower case, names are cut to the limit, and
    missing text becomes empty. A base period such as 2004-06 becomes its first year, a missing
    one 0. Rows with another base period or an overlong text are rejected. Of several rows of
    one series, the last by topic, name, periodicity, base period and method stays.
    """
    spec = PRODUCTION["series_dimension"]
    limits = {c.name: c.max_length for c in spec.limited}
    text = {c: F.coalesce(c, F.lit("")) for c in limits}
    period = F.trim(F.coalesce("base_period", F.lit("")))
    year = (F.when(period == "", F.lit(0))
            .when(period.rlike(r"^[0-9]{4}([^0-9]|\z)"), F.substring(period, 1, 4).try_cast("int")))
    cleaned = {**text, "series_code": F.trim(text["series_code"]), "periodicity": F.lower(text["periodicity"]),
               "indicator_name": F.substring(text["indicator_name"], 1, limits["indicator_name"]),
               "base_period": year.cast("smallint")}
    tidy = series.select(F.struct(*[F.col(c) for c in cleaned]).alias("given"),
                         *[value.alias(c) for c, value in cleaned.items()])
    broken = [F.when(F.col("base_period").isNull(), "base_period: not a year")]
    broken += [F.when(F.char_length(c) > n, f"{c}: over {n} characters") for c, n in limits.items()]
    tidy = tidy.withColumn("broken_rules", F.array_compact(F.array(*broken)))
    fits = F.size("broken_rules") == 0

    order = ["topic", "indicator_name", "periodicity", "base_period", "aggregation_method"]
    last = F.max(F.struct(*order)).alias("last")
    rows = tidy.where(fits).groupBy("series_code").agg(last).select("series_code", "last.*")

    def changed(column: str) -> Column:
        return F.count_if(~F.col(f"given.{column}").eqNullSafe(F.col(column).cast("string")))

    changes = tidy.agg(*[changed(c).alias(c) for c in cleaned]).unpivot(
        [], list(cleaned), "column_name", "rows_changed")
    return CleanedSeries(rows.select(*spec.column_names), tidy.where(~fits).select("given.*", "broken_rules"), changes)
