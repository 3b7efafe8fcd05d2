"""Lexicon-based sentiment, following the five VADER rules (Hutto and Gilbert, ICWSM 2014).

The lexicon is a table of lower-case ``token``, ``kind`` and ``valence``. A 'word' carries a
polarity, a 'booster' strengthens or weakens the next word and a 'negator' reverses the next three.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.columns import ColumnOrName
from tallyglass.functions.numbers import or_zero, sum_or_zero
from tallyglass.operators.skew import Lookup

# A token is a maximal run of letters, in any script, and apostrophes. Listing a-z explicitly
# avoids the slower Unicode lookup for most characters.
TOKEN = r"[a-z\p{L}']++"
LOWER_CASE_LETTER = r"\p{Ll}"

# Scoring rule weights.
CAPITALS_BOOST = 0.733
NEGATION_FACTOR = -0.74
NEGATION_WINDOW = 3
CONTRAST_TOKEN = "but"
BEFORE_CONTRAST_WEIGHT = 0.5
AFTER_CONTRAST_WEIGHT = 1.5
EXCLAMATION_BOOST = 0.292
MAX_EXCLAMATIONS = 4
NORMALISATION_ALPHA = 15
NEUTRAL_THRESHOLD = 0.05

# Round sums so that opposite valences cancel to exactly zero regardless of summation order.
SUM_DECIMALS = 9


def tokens(text: ColumnOrName) -> Column:
    """Split text into an array of tokens, preserving case."""
    return F.regexp_extract_all(text, F.lit(TOKEN), 0)


def score_texts(
    df: DataFrame, key: str, text_col: str, lexicon: DataFrame
) -> DataFrame:
    """Return ``matched_words``, a ``score`` from -1 to 1 and a ``tone`` for each distinct key.

    Rows with the same key must be duplicates. Tokens are matched map-side, and only the
    deduplicated matches are shuffled. The windows and the per-text sum reuse that single shuffle.
    """
    matches = _extract_relevant_tokens(df, key, text_col, lexicon)
    text_totals = (
        matches.groupBy(key)
        .agg(F.collect_set(F.struct(matches.drop(key).columns)).alias("_matches"))
        .select(key, F.inline("_matches"))
        .withColumn("_weight", _adjusted_valence(key))
        .groupBy(key)
        .agg(
            F.count("_weight").alias("matched_words"),
            F.round(sum_or_zero("_weight"), SUM_DECIMALS).alias("_sum"),
            or_zero(F.max("_marks")).alias("_marks"),
        )
    )
    emphasis = EXCLAMATION_BOOST * F.least("_marks", F.lit(MAX_EXCLAMATIONS))
    total = F.col("_sum") + F.signum("_sum") * emphasis
    score = total / F.sqrt(total * total + NORMALISATION_ALPHA)
    tone = F.when(score >= NEUTRAL_THRESHOLD, "positive").when(
        score <= -NEUTRAL_THRESHOLD, "negative"
    )
    output_cols = {"score": score, "tone": tone.otherwise("neutral")}
    return text_totals.withColumns(output_cols).select(
        key, "matched_words", *output_cols
    )


def _extract_relevant_tokens(
    df: DataFrame, key: str, text_col: str, lexicon: DataFrame
) -> DataFrame:
    """Return lexicon and contrast tokens, plus each text's first token so no text is dropped."""
    all_tokens = (
        df.withColumn("_has_lower_case", F.col(text_col).rlike(LOWER_CASE_LETTER))
        .withColumn(
            "_marks", F.length(text_col) - F.length(F.replace(text_col, F.lit("!")))
        )
        .select(
            "*", F.posexplode_outer(tokens(text_col)).alias("_position", "_written")
        )
        .withColumn("_token", F.lower("_written"))
    )
    entries = lexicon.select("token", "kind", "valence").toDF(
        "_token", "_kind", "_valence"
    )
    is_first = or_zero("_position") == 0
    is_contrast = F.col("_token") == CONTRAST_TOKEN
    has_caps_emphasis = F.col("_has_lower_case") & ~F.col("_written").rlike(
        LOWER_CASE_LETTER
    )
    return (
        Lookup.of(entries, ["_token"])
        .join_to(all_tokens, "left")
        .filter(is_first | F.col("_kind").isNotNull() | is_contrast)
        .withColumns({"_is_contrast": is_contrast, "_is_shouted": has_caps_emphasis})
        .select(
            key,
            "_position",
            "_kind",
            "_valence",
            "_is_contrast",
            "_is_shouted",
            "_marks",
        )
    )


def _adjusted_valence(key: str) -> Column:
    """Adjust word valence for capitals, boosters, negation and contrast; null for other tokens."""
    window = Window.partitionBy(key).orderBy("_position")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    kind = F.col("_kind")
    valence = F.col("_valence")
    position = F.col("_position")

    booster = F.max(F.when(kind == "booster", valence)).over(
        window.rangeBetween(-1, -1)
    )
    is_negated = F.bool_or(kind == "negator").over(
        window.rangeBetween(-NEGATION_WINDOW, -1)
    )
    contrast_pos = F.min(F.when(F.col("_is_contrast"), position)).over(full_window)

    boost = F.when(F.col("_is_shouted"), CAPITALS_BOOST).otherwise(0.0) + or_zero(
        booster
    )
    contrast_weight = F.when(position < contrast_pos, BEFORE_CONTRAST_WEIGHT).when(
        position > contrast_pos, AFTER_CONTRAST_WEIGHT
    )
    weight = (valence + F.signum(valence) * boost) * F.when(
        is_negated, NEGATION_FACTOR
    ).otherwise(1.0)
    return F.when(kind == "word", weight * contrast_weight.otherwise(1.0))
