"""Tests for the video study's thresholds, sort orders, estimates, models and side outputs."""

import re
from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyglass.functions.columns import to_bigint_or_fail
from tallyglass.functions.dates import start_of_day_literal
from tallyglass.plans.video import (
    duckdb_sql,
    engagement,
    jobs,
    models,
    performance,
    queries,
)
from tallyglass.plans.video.metrics import COUNT_COLUMNS, METRICS, VIEWS
from tallyglass.plans.video.significance import length_rank_sums
from tallyglass.sources.csv import read_csv, write_csv
from tallyglass.sources.tables import read_table
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    assert_sorted,
    get_physical_plan,
)
from tests.frames import make_df, table, write_data_folder

EARLIER = datetime(2023, 9, 30, 23, 59)
LATER = datetime(2023, 10, 1)


def test_label_threshold_is_exclusive_and_flag_threshold_is_inclusive(spark):
    videos = table(spark, "videos", [{"video_id": n, VIEWS: n} for n in range(1, 6)])
    high_engagement = engagement.engagement_labels(videos).where(
        "view_engagement = 'High'"
    )
    assert_rows(high_engagement.select("video_id"), [(5,)])
    flagged = performance.performance_scores(videos).where("high_performing = 1")
    assert_rows(flagged.select("video_id"), [(4,), (5,)])


def test_reports_are_sorted(spark, awkward_data):
    assert_sorted(
        queries.metric_histograms(spark, awkward_data), "metric", "metric_value"
    )
    assert_sorted(queries.length_segments(spark, awkward_data), "video_length_category")


def test_count_reports_prune_caption_column(spark, small_data):
    for query in (
        queries.performance_scores,
        queries.metric_histograms,
        queries.creator_breakouts,
    ):
        assert "caption" not in get_physical_plan(query(spark, small_data), "formatted")


def test_study_rerun_overwrites_reports(spark, small_data, awkward_data, tmp_path):
    for data_dir in (awkward_data, small_data):
        jobs.run_engagement_study(spark, data_dir, str(tmp_path))
    outputs = {
        folder.name: spark.read.parquet(str(folder)) for folder in tmp_path.iterdir()
    }
    quartiles = (
        read_table(spark, small_data, "videos")
        .select(*COUNT_COLUMNS)
        .toPandas()
        .quantile(0.75)
    )
    assert_rows(outputs.pop("thresholds"), zip(METRICS, quartiles))
    assert len(outputs) == 5
    for name, df in outputs.items():
        sql = getattr(duckdb_sql, name.upper())
        if "sum_of_ranks" in df.columns:
            sql = f"SELECT * REPLACE (sum_of_ranks::DECIMAL(38, 0) AS sum_of_ranks) FROM ({sql})"
        assert_matches_sql(df, sql, small_data)


def test_sentiment_study_reads_and_exports_csv(spark, awkward_data, tmp_path):
    videos = read_table(spark, awkward_data, "videos")
    csv_path = write_csv(videos, str(tmp_path), "source")
    for _ in range(2):
        result = jobs.run_sentiment_study(spark, csv_path, str(tmp_path))
    assert_matches_sql(result, duckdb_sql.SENTIMENT_INDEPENDENCE, awkward_data)
    cells = spark.read.parquet(str(tmp_path / "expected_counts"))
    assert_matches_sql(cells, duckdb_sql.SENTIMENT_EXPECTED_COUNTS, awkward_data)
    schema = performance.score_videos(videos).schema.toDDL()
    export = read_csv(spark, str(tmp_path / "scored_videos"), schema)
    assert_matches_sql(export, duckdb_sql.SCORES_EXPORT, awkward_data)


def test_sentiment_study_accepts_any_csv_with_count_and_label_columns(spark, tmp_path):
    lines = [
        f"{n},{n}.0,{n}.0,7,{n}.0,{'positive' if n > 5 else 'neutral'}"
        for n in range(8)
    ]
    (tmp_path / "in.csv").write_text(
        "\n".join([",".join(["#", *COUNT_COLUMNS, "Sentiment"]), *lines])
    )
    result = jobs.run_sentiment_study(
        spark, f"{tmp_path}/in.csv", str(tmp_path), infer=True
    )
    assert_rows(result.drop("p_value"), [(8, 32 / 9, 1, True)])


def test_each_cohort_is_written_to_own_partition_with_all_columns(
    spark, small_data, tmp_path
):
    videos = read_table(spark, small_data, "videos")
    for cohort in jobs.build_cohorts(spark, small_data, str(tmp_path)).collect():
        stored = spark.read.parquet(
            f"{tmp_path}/cohorts/high_performing={cohort.high_performing}"
        )
        assert stored.columns == [*videos.columns, "composite_score"]
        assert stored.count() == cohort.video_count


@pytest.mark.parametrize("folder", ["large_data", "awkward_data"])
def test_approx_queries_are_within_a_tenth_of_a_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    videos = (
        read_table(spark, data_dir, "videos")
        .select("creator_id", *COUNT_COLUMNS)
        .toPandas()
    )
    thresholds = queries.approx_engagement_thresholds(spark, data_dir).collect()
    assert len(thresholds) == 20
    for metric, percentile, count, threshold in thresholds:
        values = videos[METRICS[metric]].dropna().sort_values().tolist()
        assert count == len(values)
        assert bisect_left(values, threshold) <= (percentile / 100 + 0.001) * count + 1
        assert bisect_right(values, threshold) >= (percentile / 100 - 0.001) * count - 1
    video_counts = videos.creator_id.value_counts()
    dominant = video_counts[video_counts >= 0.0015 * video_counts.sum()]
    assert (
        dict(queries.approx_dominant_creators(spark, data_dir).collect())
        == dominant.to_dict()
    )


def test_high_views_are_predicted_without_leakage(spark, medium_data):
    videos = read_table(spark, medium_data, "videos")
    predicted = models.predict_high_views(videos)
    labelled = predicted.toPandas().dropna()
    is_high = labelled.high_views.astype(bool)
    u_stat = (
        labelled.probability.rank()[is_high].sum()
        - is_high.sum() * (is_high.sum() + 1) / 2
    )
    assert u_stat / (is_high.sum() * (~is_high).sum()) >= 0.66

    is_training = F.col("posted_at") < start_of_day_literal(models.TRAINING_END)
    masked = videos.withColumns(
        {name: F.when(is_training, F.col(name)) for name in COUNT_COLUMNS}
    )
    expected = predicted.drop("high_views").collect()
    assert_rows(models.predict_high_views(masked).drop("high_views"), expected)


@pytest.mark.parametrize("earlier_views", [[], [None], [5, 5], [1, 2, 3, 9]])
def test_every_holdout_video_gets_a_probability(spark, earlier_views):
    train = [
        {"video_id": n, "posted_at": EARLIER, VIEWS: v}
        for n, v in enumerate(earlier_views)
    ]
    holdout = [{"video_id": 50, "posted_at": LATER}] * 2 + [{"video_id": 51}]
    (row,) = models.predict_high_views(
        table(spark, "videos", train + holdout)
    ).collect()
    assert (row.video_id, row.high_views) == (50, None)
    assert 0 <= row.probability <= 1


def test_sentiment_classifier_beats_majority_class_baseline_on_holdout(
    spark, medium_data
):
    labelled = queries.sentiment_classifier(spark, medium_data).toPandas().dropna()
    baseline_accuracy = labelled.sentiment.value_counts(normalize=True).max()
    assert (
        labelled.sentiment == labelled.predicted_sentiment
    ).mean() >= baseline_accuracy + 0.25


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([], ["neutral"] * 3),
        ([(None, "positive")], ["positive"] * 3),
        (
            [("yay", "positive")] * 3 + [("ugh", "negative")] * 2,
            ["positive", "negative", "positive"],
        ),
    ],
)
def test_classifier_fits_only_on_training_period_labels(spark, examples, expected):
    # The captions are synthetic test data.
    to_score = [
        ("YAY", "negative", LATER),
        ("ugh ugh", "Positive", EARLIER),
        (None, "neutral", None),
    ]
    rows = to_score + [(*example, EARLIER) for example in examples]
    columns = "video_id", "caption", "sentiment", "posted_at"
    videos = table(
        spark, "videos", [dict(zip(columns, (n, *row))) for n, row in enumerate(rows)]
    )
    assert_rows(
        models.classify_sentiment(videos).drop("sentiment"), enumerate(expected)
    )


def test_rank_sum_beyond_64_bits_is_exact_and_bigint_cast_raises(spark):
    count = 5 * 10**9
    schema = f"video_length_category string, {VIEWS} bigint, count bigint"
    sums = length_rank_sums(make_df(spark, schema, [("a", 1, count), ("b", 2, count)]))
    assert_rows(sums.select("sum_of_ranks"), [(count,), (count * (count + 1),)])
    with pytest.raises(Exception, match="sum_of_ranks outgrew bigint"):
        sums.select(to_bigint_or_fail("sum_of_ranks")).collect()


@pytest.mark.parametrize(
    "query", [queries.caption_sentiment, queries.sentiment_classifier]
)
def test_captions_are_not_shuffled(spark, small_data, query):
    plan = get_physical_plan(query(spark, small_data), "formatted")
    exchange_inputs = re.findall(r"\d\) Exchange\nInput .*", plan)
    assert exchange_inputs and "caption" not in "".join(exchange_inputs)


def test_tone_study_outputs_match_known_values(spark, tmp_path):
    videos = [
        {"video_id": n, VIEWS: n, "caption": "good" if n >= 6 else None}
        for n in range(8)
    ]
    lexicon = [{"token": "good", "kind": "word", "valence": 1.0}]
    data_dir = write_data_folder(
        tmp_path / "data", videos=videos * 2, sentiment_lexicon=lexicon
    )
    expected = (8, 2, 32 / 9, 1, 0.0593464, True, 12.0, 7**0.5, 0.0081510)
    assert_rows(
        jobs.run_tone_study(spark, data_dir, str(tmp_path)), [expected], tolerance=1e-6
    )
    scored_videos = spark.read.parquet(str(tmp_path / "toned_videos"))
    assert_rows(
        scored_videos.select("video_id", "score", "tone", "high_performing"),
        [
            (n, 0.25, "positive", 1) if n >= 6 else (n, 0.0, "neutral", 0)
            for n in range(8)
        ],
    )
    cells = spark.read.parquet(str(tmp_path / "expected_counts"))
    assert_rows(
        cells.select("observed", "expected"), [(6, 4.5), (0, 1.5), (0, 1.5), (2, 0.5)]
    )


def make_sparse_videos():
    """Build videos where only the top quartile is positive; creator 1 has 1 positive out of 3."""
    sentiments = ["negative"] * 6 + ["positive"] * 2
    creators = [1, 1, 2, 2, None, None, 1, None]
    labels = enumerate(zip(sentiments, creators))
    return [
        {"video_id": n, VIEWS: n, "sentiment": s, "creator_id": c}
        for n, (s, c) in labels
    ]


def test_exact_tests_deduplicate_videos_overall_and_per_creator(spark):
    videos = table(spark, "videos", make_sparse_videos() + make_sparse_videos()[:3])
    expected = [(None, 8, 1, True, 1 / 28), (1, 3, 1, True, 1 / 3)]
    assert_rows(performance.sentiment_exact_tests(videos), expected)


def test_sentiment_study_on_split_csv_adds_exact_test_for_sparse_cells(spark, tmp_path):
    videos = table(
        spark, "videos", [{**row, "caption": "a\nb"} for row in make_sparse_videos()]
    )
    csv_path = write_csv(videos.coalesce(1), str(tmp_path), "export")
    assert (
        jobs.run_sentiment_study(spark, csv_path, str(tmp_path), split=True).first().dof
        == 1
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/exact_test"), [(1 / 28, True)])
