"""Composite performance scoring and tests of association with sentiment and tone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.numbers import sum_or_zero
from tallyglass.operators.contingency import chi_square_test, count_cells
from tallyglass.operators.exact_tests import exact_tests
from tallyglass.operators.rank_tests import mann_whitney
from tallyglass.operators.scoring import Scorer
from tallyglass.operators.sentiment import score_texts
from tallyglass.plans.video.metrics import (
    COUNT_COLUMNS,
    HIGH_PERCENTILE,
    METRICS,
    VIEWS,
)
from tallyglass.sources.tables import inline_table, stage


def fit_deduplicated_scorer(videos: DataFrame) -> Scorer:
    """Fit a scorer on deduplicated videos, so that redelivered records count once."""
    counts = stage(
        videos.select("video_id", *COUNT_COLUMNS).distinct().drop("video_id")
    )
    return Scorer.fit(counts, COUNT_COLUMNS, HIGH_PERCENTILE)


def score_videos(videos: DataFrame, scorer: Scorer | None = None) -> DataFrame:
    """Add per-metric z-scores, their sum ``composite_score`` and the ``high_performing`` flag.

    If ``scorer`` is omitted, one is fit on ``videos`` and their top quartile is flagged.
    """
    scorer = scorer or Scorer.fit(videos, COUNT_COLUMNS, HIGH_PERCENTILE)
    new_columns = {
        f"{name}_z": scorer.scales[col].standardized() for name, col in METRICS.items()
    }
    new_columns |= {"composite_score": scorer.score(), "high_performing": scorer.flag()}
    return videos.withColumns(new_columns)


def performance_scores(videos: DataFrame) -> DataFrame:
    """Return each video's z-scores, composite score and performance flag."""
    return score_videos(videos.select("video_id", *COUNT_COLUMNS)).drop(*COUNT_COLUMNS)


def cohort_summary(scored: DataFrame) -> DataFrame:
    """Return the video count, score range and total views of each performance cohort."""
    return scored.groupBy("high_performing").agg(
        F.count("*").alias("video_count"),
        F.min("composite_score").alias("min_score"),
        F.max("composite_score").alias("max_score"),
        sum_or_zero(VIEWS).alias("total_views"),
    )


def performance_contingency_cells(
    scored: DataFrame, by: str = "sentiment"
) -> DataFrame:
    """Build the contingency table of ``by`` against ``high_performing``, excluding nulls."""
    return count_cells(scored, by, "high_performing")


def independence(cells: DataFrame) -> DataFrame:
    """Run a chi-square independence test on the output of :func:`performance_contingency_cells`."""
    return chi_square_test(cells).select(
        F.col("row_count").alias("video_count"),
        "chi2",
        "dof",
        "p_value",
        "low_expected_count",
    )


def exact_test_if_sparse(cells: DataFrame, chi_square: DataFrame) -> DataFrame:
    """Return exact-test ``p_value`` and ``is_exact`` if an expected count is low, else no rows."""
    if chi_square.first().low_expected_count:
        return exact_tests(cells).select("p_value", "is_exact")
    return inline_table(cells.sparkSession, [], "p_value double, is_exact boolean")


def sentiment_exact_tests(videos: DataFrame) -> DataFrame:
    """Run exact tests of sentiment against high performance, per creator and overall.

    Videos are deduplicated and flagged using a global threshold. The overall test has a null
    ``creator_id`` and is the only one to include videos without a creator. Creators whose videos
    all share one sentiment or one ``high_performing`` value are omitted.
    """
    deduped = stage(
        videos.select("video_id", "creator_id", "sentiment", *COUNT_COLUMNS).distinct()
    )
    creator = F.col("creator_id")
    group_key = F.explode(F.array_distinct(F.array(creator, F.lit(None)))).alias(
        "creator_id"
    )
    cells = (
        score_videos(deduped)
        .dropna(subset="sentiment")
        .select(group_key, "sentiment", "high_performing")
        .groupBy("creator_id", "sentiment", "high_performing")
        .agg(F.count("*").alias("observed"))
    )
    results = exact_tests(stage(cells), by=["creator_id"])
    return results.withColumnRenamed("row_count", "video_count").drop("is_exact")


def caption_sentiment(videos: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the caption sentiment score and tone of each distinct video."""
    return score_texts(videos, "video_id", "caption", lexicon)


def with_tone_and_performance(videos: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Deduplicate and score videos, replacing each caption with its sentiment score and tone."""
    deduped = stage(videos.drop("caption").distinct())
    videos_with_tone = deduped.join(caption_sentiment(videos, lexicon), "video_id")
    scored = score_videos(
        videos_with_tone, Scorer.fit(deduped, COUNT_COLUMNS, HIGH_PERCENTILE)
    )
    return scored.select(
        *deduped.columns, "score", "tone", "composite_score", "high_performing"
    )


def tone_tests(toned: DataFrame, cells: DataFrame) -> DataFrame:
    """Test tone category and sentiment score against high performance, returning a single row.

    The chi-square test uses the tone contingency table ``cells``. The Mann-Whitney U test compares
    high performers' scores with all others, rounded to six decimals so that equal scores tie.
    """
    rounded = toned.select("high_performing", F.round("score", 6).alias("score"))
    rank_test = mann_whitney(rounded, "high_performing", "score", 1, 0).select(
        F.struct("*")
    )
    high_count = cells.filter("high_performing = 1").agg(sum_or_zero("observed"))
    chi_square = independence(cells)
    return chi_square.withColumn("ranks", rank_test.scalar()).select(
        "video_count",
        high_count.scalar().alias("high_count"),
        *chi_square.columns[1:],
        *(
            F.col("ranks")[name].alias(f"score_{name}")
            for name in ("u", "z", "p_value")
        ),
    )


def tone_summary(toned: DataFrame) -> DataFrame:
    """Summarise video performance and agreement with the annotated sentiment, by tone."""
    return toned.groupBy("tone").agg(
        F.count("*").alias("video_count"),
        F.sum("high_performing").alias("high_count"),
        F.avg(VIEWS).alias("mean_views"),
        F.count("sentiment").alias("labelled_count"),
        F.count_if(F.col("sentiment") == F.col("tone")).alias("agreeing_count"),
    )
