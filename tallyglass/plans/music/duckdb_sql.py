"""DuckDB SQL equivalents of the functions in ``queries``, under the same names in uppercase."""

_PERCENTS = "energy danceability valence acousticness liveness instrumentalness speechiness".split()
ALL_FEATURES = {"bpm": "bpm"} | {name: f"{name}_percent" for name in _PERCENTS}
SOUND_FEATURES = dict(list(ALL_FEATURES.items())[:7])
SCORED_FEATURES = (
    "bpm energy danceability valence instrumentalness liveness speechiness".split()
)
TEMPO_LABELS = [
    "60-80 bpm",
    "80-100 bpm",
    "100-120 bpm",
    "120-140 bpm",
    "140-160 bpm",
    "160+ bpm",
]
QUARTILE_LABELS = {
    1: "Upper Quartile",
    2: "Second Interquartile Range",
    3: "Third Interquartile Range",
    4: "Lower Quartile",
}
PICKED_TITLES = (
    "Velmorique",
    "Tin Orchardry",
    "Quillfira",
    "ZUNDRAVO - Remix",
    'Who Hid "Mossvane"?',
    "Brûlewind",
)


def _zscore(column: str, rows: str = "tracks") -> str:
    mean = f"(SELECT avg({column}) FROM {rows})"
    return (
        f"({column} - {mean}) / (SELECT nullif(stddev_samp({column}), 0) FROM {rows})"
    )


_BAND = (
    "CASE WHEN bpm >= 60 THEN least(greatest(ceil((bpm - 60) / 20), 1), 6)::INTEGER END"
)
_BAND_LABEL = f"{TEMPO_LABELS}[band]"
_ARTIST_BANDS = f"""(
    SELECT artist_name, count(DISTINCT {_BAND}) AS bpm_bucket_count, avg(streams) AS artist_streams
    FROM tracks GROUP BY ALL)"""
_QUARTILE = "ntile(4) OVER (ORDER BY streams DESC NULLS LAST, track_id)"

STREAMS_BY_TEMPO = f"""
SELECT {_BAND_LABEL} AS bpm_range, avg(streams) AS avg_streams, band AS sort_order
FROM (SELECT streams, coalesce({_BAND}, 6) AS band FROM tracks) GROUP BY band ORDER BY band"""

TEMPO_STREAM_SPREAD = f"""
SELECT {_BAND_LABEL} AS bpm_range, count(*) AS track_count, avg(streams) AS avg_streams,
    stddev_samp(streams) AS stddev_streams, quantile_cont(streams, 0.25) AS p25,
    quantile_cont(streams, 0.5) AS p50, quantile_cont(streams, 0.75) AS p75,
    count(*) FILTER (streams > (SELECT quantile_cont(streams, 0.75) FROM tracks))
        AS top_quarter_count
FROM (SELECT streams, {_BAND} AS band FROM tracks WHERE streams IS NOT NULL) GROUP BY band"""

ARTIST_VERSATILITY = f"""
SELECT bpm_bucket_count, avg(artist_streams) AS avg_streams FROM {_ARTIST_BANDS} GROUP BY ALL"""

TEMPO_OUTLIERS = f"""
SELECT * FROM (
    SELECT track_id, artist_name, track_name, bpm, streams, bpm_bucket_count,
        {_zscore("bpm")} AS z_score_bpm, {_zscore("streams")} AS z_score_streams
    FROM tracks LEFT JOIN {_ARTIST_BANDS} USING (artist_name))
WHERE abs(z_score_bpm) > 1.5"""

PICKED_TRACKS = f"""
SELECT artist_name, track_name, bpm, streams, bpm_bucket_count,
    {_zscore("streams")} AS z_score_streams, {_zscore("bpm")} AS z_score_bpm
FROM tracks JOIN {_ARTIST_BANDS} USING (artist_name)
WHERE track_name IN {PICKED_TITLES} ORDER BY bpm NULLS LAST"""

STUDY_JOB = PICKED_TRACKS

ARTIST_TEMPO_CONCORDANCE = """
WITH songs AS (
    SELECT DISTINCT track_id, artist_name, bpm, streams FROM tracks
    WHERE bpm IS NOT NULL AND streams IS NOT NULL)
SELECT artist_name, count(DISTINCT a.track_id) + 1 AS track_count, count(*) AS pair_count,
    count(*) FILTER (sign(a.bpm - b.bpm) * sign(a.streams - b.streams) > 0) AS faster_wins,
    count(*) FILTER (sign(a.bpm - b.bpm) * sign(a.streams - b.streams) < 0) AS slower_wins,
    (faster_wins - slower_wins) / pair_count AS concordance
FROM songs a JOIN songs b USING (artist_name) WHERE a.track_id < b.track_id GROUP BY artist_name"""

_CORRELATIONS = ", ".join(
    f"nullif(corr({column}, streams), 'NaN') AS {name}_stream_correlation"
    for name, column in SOUND_FEATURES.items()
).replace("acousticness_stream", "acoustic_stream")

FEATURE_CORRELATIONS = f"SELECT {_CORRELATIONS} FROM tracks"

_HAS_SCORED = " AND ".join(
    f"{ALL_FEATURES[name]} IS NOT NULL" for name in SCORED_FEATURES
)
_ABS_ZSCORES = ", ".join(
    f"abs({_zscore(ALL_FEATURES[name], 'kept')}) AS {name}_abs_zscore"
    for name in SCORED_FEATURES
)

FEATURE_ZSCORES = f"""
WITH kept AS (SELECT * FROM tracks WHERE {_HAS_SCORED})
SELECT track_id, track_name, artist_name, bpm, streams,
    {", ".join(ALL_FEATURES[name] for name in SCORED_FEATURES[1:])}, {_ABS_ZSCORES}
FROM kept ORDER BY streams NULLS LAST"""

NEW_RELEASE_ZSCORES = f"""
WITH old AS (SELECT * FROM tracks WHERE released_year < 2023)
SELECT track_id, {_zscore("bpm", "old")} AS z_score_bpm,
    {_zscore("energy_percent", "old")} AS z_score_energy,
    {_zscore("streams", "old")} AS z_score_streams
FROM tracks WHERE released_year >= 2023"""

OUTLIER_TRIMMING = f"""
WITH RECURSIVE trimmed (feature, steps, kept, whole) AS (
    SELECT feature, 0, kept, len(kept)
    FROM (
        SELECT list_filter(coalesce(list(COLUMNS('bpm|_percent')), []), lambda x: x IS NOT NULL)
        FROM tracks) UNPIVOT (kept FOR feature IN (COLUMNS(*)))
    UNION ALL
    SELECT feature, steps + 1, typical, whole
    FROM (
        SELECT *, list_filter(kept, lambda x: abs(x - mean) <= 3 * deviation) AS typical
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM trimmed))
    WHERE len(kept) > 1 AND len(typical) < len(kept))
SELECT feature, steps AS rounds, len(kept) AS kept_count, whole - len(kept) AS removed_count,
    list_avg(kept) AS mean_value, list_stddev_samp(kept) AS stddev_value,
    list_min(kept) AS min_value, list_max(kept) AS max_value
FROM trimmed QUALIFY steps = max(steps) OVER (PARTITION BY feature)"""

TRACK_QUARTILES = f"""
SELECT track_id, streams, rank() OVER (ORDER BY streams DESC NULLS LAST) AS stream_rank,
    ({_QUARTILE})::INTEGER AS stream_quartile
FROM tracks"""

QUARTILE_PROFILE = f"""
SELECT {list(QUARTILE_LABELS.values())}[quartile] AS stream_bucket,
    {", ".join(f"avg({column}) AS avg_{name}" for name, column in SOUND_FEATURES.items())},
    avg(streams) AS avg_streams
FROM (SELECT *, {_QUARTILE} AS quartile FROM tracks) GROUP BY quartile ORDER BY quartile"""

QUARTILE_FEATURE_SPREAD = f"""
SELECT stream_quartile, feature, count(value) AS value_count, avg(value) AS mean_value,
    var_samp(value) AS variance_value, stddev_samp(value) AS stddev_value,
    quantile_cont(value, 0.25) AS p25, median(value) AS p50, quantile_cont(value, 0.75) AS p75
FROM (SELECT *, {_QUARTILE}::INTEGER AS stream_quartile FROM tracks)
UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(SOUND_FEATURES.values())}))
GROUP BY ALL"""

SAME_TITLE_PAIRS = """
SELECT DISTINCT a.track_id AS first_track_id, b.track_id AS second_track_id, artist_name,
    track_name, b.bpm - a.bpm AS bpm_difference, b.streams - a.streams AS streams_difference
FROM tracks a JOIN tracks b USING (artist_name, track_name) WHERE a.track_id < b.track_id"""

TITLE_VARIANT_GROUPS = r"""
WITH RECURSIVE named AS MATERIALIZED (
    SELECT DISTINCT track_id, streams, trim(lower(nfc_normalize(artist_name)), ' ') AS artist,
        list_sort(list_distinct(
            regexp_extract_all(lower(nfc_normalize(track_name)), '[\p{L}\p{Nd}]+'))) AS words
    FROM tracks
), entries AS (
    SELECT track_id, artist, len(words) AS size, unnest(words) AS word FROM named
), links AS MATERIALIZED (
    SELECT a.track_id, b.track_id AS other
    FROM entries a JOIN entries b USING (artist, word) WHERE a.track_id <> b.track_id
    GROUP BY a.track_id, b.track_id, a.size, b.size
    HAVING 3 * count(*) >= 2 * (a.size + b.size - count(*))
), reached(track_id, source) AS (
    SELECT track_id, track_id FROM named
    UNION
    SELECT other, source FROM reached JOIN links USING (track_id) WHERE source < other
)
SELECT track_id, (SELECT count(*) FROM links WHERE links.track_id = named.track_id) AS link_count,
    group_id, count(*) OVER own AS group_size,
    coalesce(sum(streams) OVER own, 0)::BIGINT AS group_streams
FROM named
JOIN (SELECT track_id, min(source) AS group_id FROM reached GROUP BY ALL) USING (track_id)
WINDOW own AS (PARTITION BY group_id)"""
