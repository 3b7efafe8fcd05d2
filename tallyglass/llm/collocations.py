"""Collocation mining: finding phrases whose parts usually co-occur, such as names, terms and idioms.

A phrase with count ``a`` can be split into a prefix with count ``l`` and a suffix with count ``r``.
Their symmetric conditional probability is ``a * a / (l * r)`` (da Silva and Lopes, 1999), which
is 1 if neither occurs without the other. A phrase's score is the minimum of this value over all
split points.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.llm.phrase_counts import count_phrases
from tallyglass.operators.skew import Lookup
from tallyglass.session import get_shuffle_partitions

SCORE_SCALE = 1_000_000

# Maximum salted partitions per language. Only the top phrases of each enter the final ranking.
MAX_RANKING_PARTITIONS = 512


def mine_collocations(
    docs: DataFrame,
    *,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    top: int = 2000,
) -> DataFrame:
    """Return the ``top`` collocations per language from the full texts in ``docs`` (lang, text).

    The output has the :func:`score_phrases` columns plus a 1-based ``rank``. Ties are broken by
    descending frequency, then UTF-8 byte order. As in ``count_phrases``, null and empty texts are
    ignored, duplicate rows are each counted, and empty input returns no rows.
    """
    scored = score_phrases(count_phrases(docs, max_words, min_count), nested_percent)
    num_partitions = min(
        get_shuffle_partitions(docs.sparkSession), MAX_RANKING_PARTITIONS
    )
    for partition_cols in (
        ["lang", F.pmod(F.xxhash64("phrase"), F.lit(num_partitions))],
        ["lang"],
    ):
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        scored = scored.withColumn("rank", F.row_number().over(rank_window)).filter(
            f"rank <= {top}"
        )
    return scored.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def score_phrases(counts: DataFrame, nested_percent: int = 50) -> DataFrame:
    """Score phrases of two or more words, returning (lang, phrase, a, l, r, n, score).

    ``score`` is in millionths, using exact integer division. Ties between splits go to the first.
    ``n`` is the language's total word count. A nested phrase is dropped if a single longer phrase
    containing it accounts for at least ``nested_percent`` percent of its occurrences.
    """
    phrases = counts.select("lang", "phrase", F.col("count").alias("a"))
    phrases = phrases.withColumn("words", F.split("phrase", " ")).filter(
        F.size("words") > 1
    )
    splits = phrases.withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    )
    count_lookup = Lookup.of(counts.toDF("lang", "part", "count"), ["lang", "part"])
    parts = {"l": _subphrase(1, "k"), "r": _subphrase(F.col("k") + 1, F.size("words"))}
    split_counts = splits
    for name, part in parts.items():
        join_input, skew_source = (
            df.withColumn("part", part) for df in (split_counts, splits)
        )
        split_counts = count_lookup.join_to(
            join_input, skew_source=skew_source
        ).withColumnRenamed("count", name)

    a, left, right = (F.col(name).cast("decimal(38,0)") for name in "alr")
    score = F.call_function("div", SCORE_SCALE * a * a, left * right).alias("score")
    min_score_split = F.min(F.struct(score, "k", "a", "l", "r")).alias("cut")
    scored = (
        split_counts.groupBy("lang", "phrase")
        .agg(min_score_split)
        .select("lang", "phrase", "cut.*")
        .join(_max_enclosing_counts(phrases), ["lang", "phrase"], "left")
        .filter(F.col("around").isNull() | (100 * F.col("around") < nested_percent * a))
    )
    word_totals = counts.filter(F.col("phrase") == "").select(
        "lang", F.col("count").alias("n")
    )
    totals_lookup = Lookup.of(word_totals, ["lang"])
    result = totals_lookup.join_to(scored, skew_source=counts)
    return result.select("lang", "phrase", "a", "l", "r", "n", "score")


def _max_enclosing_counts(phrases: DataFrame) -> DataFrame:
    """For each multi-word subphrase, return the highest count of a longer phrase containing it."""
    num_words = F.size("words")
    return (
        phrases.filter(num_words > 2)
        .withColumn("length", F.explode(F.sequence(F.lit(2), num_words - 1)))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), num_words - F.col("length") + 1))
        )
        .groupBy("lang", _subphrase("start", "length").alias("phrase"))
        .agg(F.max("a").alias("around"))
    )


def _subphrase(start: Column | str | int, length: Column | str) -> Column:
    return F.array_join(F.slice("words", start, length), " ")
