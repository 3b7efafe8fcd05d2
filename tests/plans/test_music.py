"""Tests for the song study's tempo bins, sort orders, models and side outputs."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from tallyglass.plans.music import (
    duckdb_sql,
    jobs,
    models,
    performance,
    queries,
    tempo,
    variants,
)
from tallyglass.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_rows, assert_sorted
from tests.frames import table


def read_distinct_tracks(spark, data_dir):
    return (
        read_table(spark, data_dir, "tracks")
        .distinct()
        .toPandas()
        .set_index("track_id")
    )


def test_tempo_bins_include_upper_bound_and_only_streams_by_tempo_has_catch_all(spark):
    tempos = [59, 60, 80, 81, 160, 161, None]
    tracks = table(
        spark, "tracks", [{"bpm": bpm, "streams": n} for n, bpm in enumerate(tempos)]
    )
    bins = [("60-80 bpm", 1.5, 1), ("80-100 bpm", 3.0, 2), ("140-160 bpm", 4.0, 5)]
    assert tempo.streams_by_tempo(tracks).collect() == [*bins, ("160+ bpm", 11 / 3, 6)]
    counts = [
        ("60-80 bpm", 2),
        ("80-100 bpm", 1),
        ("140-160 bpm", 1),
        ("160+ bpm", 1),
        (None, 2),
    ]
    assert_rows(tempo.stream_spread(tracks).select("bpm_range", "track_count"), counts)


def test_reports_are_sorted(spark, awkward_data):
    assert_sorted(queries.feature_zscores(spark, awkward_data), "streams")
    assert_sorted(
        queries.quartile_profile(spark, awkward_data), "avg_streams", descending=True
    )


def test_study_rerun_overwrites_reports(spark, small_data, awkward_data, tmp_path):
    title_report = jobs.run_study(
        spark, awkward_data, str(tmp_path), titles=["velmorique"]
    )
    assert_sorted(title_report, "bpm")
    assert_rows(title_report.select("track_name").distinct(), [("velmorique",)])
    jobs.run_study(spark, small_data, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 6
    for folder in tmp_path.iterdir():
        sql = getattr(duckdb_sql, folder.name.upper())
        assert_matches_sql(spark.read.parquet(str(folder)), sql, small_data)


@pytest.mark.parametrize("folder", ["large_data", "awkward_data"])
def test_approx_quartile_rank_error_is_within_half_a_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    streams = sorted(read_distinct_tracks(spark, data_dir).streams.dropna())
    count = len(streams)
    tolerance = 0.005 * len(streams) + 1
    result = queries.approx_track_quartiles(spark, data_dir).collect()
    assert len(result) == count
    for _, value, quartile in result:
        assert count - bisect_right(streams, value) <= quartile * count / 4 + tolerance
        assert (
            count - bisect_left(streams, value)
            >= (quartile - 1) * count / 4 - tolerance
        )


@pytest.mark.parametrize("folder", ["medium_data", "awkward_data"])
def test_regression_matches_numpy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tracks = (
        read_distinct_tracks(spark, data_dir)
        .dropna(subset=models.FEATURES)
        .query("streams >= 0")
    )
    terms = ["intercept", *models.FEATURES]
    y = np.log1p(tracks.streams.to_numpy())
    coefficients, (rss,), *_ = np.linalg.lstsq(
        tracks.assign(intercept=1)[terms].to_numpy(), y
    )
    fit_stats = len(y), 1 - rss / (len(y) * y.var())
    expected = [(term, value, *fit_stats) for term, value in zip(terms, coefficients)]
    assert_rows(queries.streams_regression(spark, data_dir), expected)


def test_segments_are_compact_clusters_and_profiles_are_written(
    spark, medium_data, tmp_path
):
    segments = jobs.build_segments(spark, medium_data, str(tmp_path)).toPandas()
    features = read_distinct_tracks(spark, medium_data)[models.FEATURES].dropna()
    assert sorted(segments.track_id) == sorted(features.index)
    points = (
        ((features - features.mean()) / features.std(ddof=0))
        .loc[segments.track_id]
        .to_numpy()
    )
    labels = segments.segment.to_numpy() - 1
    centroids = np.array([points[labels == index].mean(axis=0) for index in range(6)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    profiles = spark.read.parquet(str(tmp_path / "segment_profiles"))
    assert_rows(
        profiles.select("segment", "track_count"),
        segments.segment.value_counts().items(),
    )


def test_tracks_with_identical_features_share_segment_on_small_input(spark):
    features = dict.fromkeys(models.FEATURES, 50)
    rows = [
        {**features, "track_id": n, "streams": n, "bpm": 90 * (n % 2)} for n in range(4)
    ]
    tracks = table(spark, "tracks", [*rows, rows[0], {"track_id": 9}])
    segments = dict(
        models.segment_tracks(tracks).select("track_id", "segment").collect()
    )
    assert segments.keys() == {0, 1, 2, 3}
    assert segments[0] == segments[2] != segments[1] == segments[3]


def test_ingest_csv_infers_schema_and_writes_typed_table(spark, tmp_path):
    (tmp_path / "songs.csv").write_text(
        'id,bpm,name,note\n1,90,"A,\n""B""",\n2,90.5,"",\n'
    )
    profile = jobs.ingest_csv(spark, str(tmp_path / "songs.csv"), str(tmp_path))
    numeric_columns = [("id", 1, "integer", 2, 0), ("bpm", 2, "number", 2, 0)]
    assert_rows(
        profile,
        [*numeric_columns, ("name", 3, "text", 2, 1), ("note", 4, "text", 2, 2)],
    )
    stored = spark.read.parquet(str(tmp_path / "tracks.parquet"))
    assert_rows(stored, [(1, 90.0, 'A,\n"B"', None), (2, 90.5, "", None)])


def test_feature_summary_statistics_per_quartile(spark):
    tempos = [90, 110, 5, None, 8]
    rows = [{"track_id": n, "streams": 7, "bpm": bpm} for n, bpm in enumerate(tempos)]
    stats = performance.quartile_feature_spread(table(spark, "tracks", rows))
    assert_rows(
        stats.where("feature = 'bpm'").drop("feature"),
        [
            (1, 2, 100.0, 200.0, 200**0.5, 95.0, 100.0, 105.0),
            (2, 1, 5.0, None, None, 5.0, 5.0, 5.0),
            (3, 0, *[None] * 6),
            (4, 1, 8.0, None, None, 8.0, 8.0, 8.0),
        ],
    )


def test_title_variants_group_transitively_across_case_unicode_form_and_punctuation(
    spark,
):
    names = [
        ("Zoë", "Café Night"),
        (
            " ZOE\N{COMBINING DIAERESIS} ",
            "night, CAFE\N{COMBINING ACUTE ACCENT}! (Live)",
        ),
        ("zoë", "Café Night - Live 2"),
        ("Zoë", "Café Day"),
        ("Zoë & Bo", "Café Night"),
        *[(None, "Café Night"), ("Zoë", "?!"), ("Zoë", None)] * 2,
    ]
    columns = "track_id", "streams", "artist_name", "track_name"
    rows = [dict(zip(columns, (n, n, *name))) for n, name in enumerate(names)]
    rows[0]["streams"] = None
    expected = [(0, 1, 0, 3, 3), (1, 2, 0, 3, 3), (2, 1, 0, 3, 3)]
    expected += [(n, 0, n, 1, n) for n in range(3, len(names))]
    assert_rows(
        variants.title_variant_groups(table(spark, "tracks", rows * 2)), expected
    )
