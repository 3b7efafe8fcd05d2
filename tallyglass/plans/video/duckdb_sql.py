"""DuckDB SQL equivalents of the functions in ``queries``, with the same names in uppercase."""

METRICS = {name: f"video_{name}_count" for name in ("view", "like", "share", "comment")}


def for_each_metric(template: str, separator: str = ", ") -> str:
    """Render a SQL template for each metric, substituting ``{name}`` and ``{column}``."""
    return separator.join(template.format(name=n, column=c) for n, c in METRICS.items())


def scored_videos_sql(rows: str, baseline: str) -> str:
    """Build SQL adding z-scores, a composite score and a flag to ``rows``, fit on ``baseline``."""
    moments = for_each_metric(
        "avg({column}) AS {name}_mean, stddev_pop({column}) AS {name}_sd"
    )
    z = "if({name}_sd > 0, ({column} - {name}_mean) / {name}_sd, 0 * {column}::DOUBLE)"
    score = for_each_metric(f"coalesce({z}, 0)", " + ")
    return f"""(
    WITH moments AS MATERIALIZED (SELECT {moments} FROM {baseline}),
    cut AS (SELECT quantile_cont({score}, 0.75) AS threshold FROM {baseline}, moments)
    SELECT r.*, {for_each_metric(z + " AS {name}_z")}, {score} AS composite_score,
        coalesce(composite_score >= threshold, false)::INTEGER AS high_performing
    FROM {rows} r, moments, cut)"""


def _chi_square_tail(statistic: str, dof: str) -> str:
    """Build SQL for the upper tail as 1 minus the lower-tail series, accurate to about 1e-12."""
    power = f"({dof} / 2 + i)"
    term = f"exp({power} * ln({statistic} / 2) - {statistic} / 2 - lgamma({power} + 1))"
    series = f"list_sum(list_transform(range(1000), lambda i: {term}))"
    return f"""CASE WHEN {statistic} <= 0 THEN 1 WHEN {statistic} > 500 THEN 0
        WHEN {statistic} > 0 THEN greatest(1 - {series}, 0) END::DOUBLE"""


def _contingency_cells(rows: str, row: str, column: str) -> str:
    return f"""(
    WITH crossed AS (SELECT * FROM {rows} WHERE {row} IS NOT NULL AND {column} IS NOT NULL)
    SELECT {row}, {column}, coalesce(cell.n, 0) AS observed,
        r.n * c.n / (SELECT count(*) FROM crossed) AS expected
    FROM (SELECT {row}, count(*) AS n FROM crossed GROUP BY ALL) r
    JOIN (SELECT {column}, count(*) AS n FROM crossed GROUP BY ALL) c ON true
    LEFT JOIN (SELECT {row}, {column}, count(*) AS n FROM crossed GROUP BY ALL) cell
        USING ({row}, {column}))"""


def _chi_square(rows: str, row: str, column: str) -> str:
    return f"""
SELECT video_count, dof, chi2_uncorrected, chi2, {_chi_square_tail("chi2", "dof")} AS p_value,
    low_expected_count
FROM (
    SELECT coalesce(sum(observed), 0)::BIGINT AS video_count,
        greatest(count(DISTINCT {row}) - 1, 0) * (count(DISTINCT {column}) - 1) AS dof,
        if(dof = 0, 0, sum((observed - expected) ** 2 / expected)) AS chi2_uncorrected,
        if(dof = 1, sum(greatest(abs(observed - expected) - 0.5, 0) ** 2 / expected),
            chi2_uncorrected) AS chi2,
        coalesce(min(expected) < 5, false) AS low_expected_count
    FROM {_contingency_cells(rows, row, column)})"""


def _rank_sums(rows: str) -> str:
    """Build SQL for size, rank sums and tie term per ``test`` and ``segment``, ignoring nulls."""
    return f"""(
    SELECT test, segment, count(*)::DOUBLE AS n, sum(low)::DOUBLE AS low_sum,
        sum(low + (t - 1) / 2) AS mean_sum, sum(t * t - 1)::DOUBLE AS ties
    FROM (
        SELECT *, rank() OVER (PARTITION BY test ORDER BY value) AS low,
            count(*) OVER (PARTITION BY test, value) AS t
        FROM ({rows}) WHERE segment IS NOT NULL AND value IS NOT NULL)
    GROUP BY ALL)"""


def _kruskal_wallis(rows: str) -> str:
    return f"""(
    SELECT *, {_chi_square_tail("h", "dof")} AS p_value
    FROM (
        SELECT test, sum(n) AS total, count(*) AS group_count, nullif(count(*) - 1, 0) AS dof,
            if(dof > 0, 12 / (total * (total + 1)) * sum(low_sum ** 2 / n) - 3 * (total + 1), NULL)
                AS h_min_rank,
            if(dof > 0, 12 / (total * (total + 1)) * sum(mean_sum ** 2 / n) - 3 * (total + 1), NULL)
                / nullif(1 - sum(ties) / (total ** 3 - total), 0) AS h
        FROM {_rank_sums(rows)} GROUP BY test))"""


LENGTH = f"""CASE WHEN video_duration_seconds <= 60 THEN ['0-10 sec', '11-30 sec', '31-60 sec'][
    1 + (video_duration_seconds > 10)::INTEGER + (video_duration_seconds > 30)::INTEGER] END"""
DISTINCT_VIDEOS = "(SELECT DISTINCT * FROM videos)"

_SCORED = scored_videos_sql("videos", "videos")
_IS_HIGH = (
    "coalesce({column} > (SELECT quantile_cont({column}, 0.75) FROM videos), false)"
)
_LONG = "({})".format(
    for_each_metric(
        "SELECT *, '{name}' AS metric, {column} AS value FROM videos", " UNION ALL "
    )
)
_SEGMENTED = f"""(
    SELECT metric, value,
        unnest(['content_type', 'verified_status', 'sentiment', 'length']) AS dimension,
        unnest([content_type, verified_status, sentiment, {LENGTH}]) AS segment
    FROM {_LONG})"""
_METRIC_NAMES = f"(SELECT unnest({list(METRICS)}) AS metric)"
_VIEWED = """(
    SELECT DISTINCT video_id, creator_id, video_view_count FROM videos
    WHERE creator_id IS NOT NULL AND video_view_count IS NOT NULL)"""

METRIC_HISTOGRAMS = f"""
SELECT metric, value AS metric_value, count(*) AS video_count
FROM {_LONG} GROUP BY ALL ORDER BY metric, metric_value NULLS LAST"""

LENGTH_SEGMENTS = f"""
SELECT video_id, {LENGTH} AS video_length_category, {for_each_metric("{column}")}
FROM videos ORDER BY 2 NULLS LAST"""

_LABELS = for_each_metric(f"if({_IS_HIGH}, 'High', 'Low') AS {{name}}_engagement")

ENGAGEMENT_LABELS = f"SELECT video_id, {_LABELS} FROM videos"

VERIFIED_ENGAGEMENT = f"""
SELECT verified_status, view_engagement, count(*) AS video_count
FROM (SELECT verified_status, {_LABELS} FROM videos) GROUP BY ALL"""

ENGAGEMENT_JOB = VERIFIED_ENGAGEMENT

HIGH_ON_ANY_METRIC = f"""
SELECT verified_status, count(*) AS video_count, count(*) FILTER (is_high) AS high_count,
    high_count / video_count AS high_share
FROM (SELECT verified_status, {for_each_metric(_IS_HIGH, " OR ")} AS is_high FROM videos)
GROUP BY verified_status"""

ENGAGEMENT_BY_SEGMENT = f"""
SELECT dimension, segment, metric, count(*) AS video_count, count(value) AS value_count,
    avg(value) AS mean_value, quantile_cont(value, 0.5) AS median_value
FROM {_SEGMENTED} GROUP BY ALL"""

ENGAGEMENT_RATE_DECILES = """
WITH rated AS (
    SELECT *, coalesce(list_sum([video_like_count, video_share_count, video_comment_count]), 0)
        / video_view_count AS rate
    FROM videos WHERE video_view_count > 0)
SELECT decile::INTEGER AS decile, count(*) AS video_count, min(rate) AS min_rate,
    avg(rate) AS mean_rate, max(rate) AS max_rate, avg(video_view_count) AS mean_views,
    avg(video_duration_seconds) AS mean_duration
FROM (SELECT *, ntile(10) OVER (ORDER BY rate DESC, video_id) AS decile FROM rated) GROUP BY ALL"""

METRIC_CORRELATIONS = f"""
SELECT metric, count(value + video_view_count) AS pair_count,
    nullif(corr(value, video_view_count), 'NaN') AS correlation
FROM {_METRIC_NAMES} LEFT JOIN {_LONG} USING (metric) WHERE metric <> 'view' GROUP BY ALL"""

RANK_CORRELATIONS = f"""
WITH ranked AS (
    SELECT metric,
        rank() OVER (PARTITION BY metric ORDER BY value)
            + (count(*) OVER (PARTITION BY metric, value) - 1) / 2 AS x,
        rank() OVER (PARTITION BY metric ORDER BY video_view_count)
            + (count(*) OVER (PARTITION BY metric, video_view_count) - 1) / 2 AS y
    FROM {_LONG} WHERE value IS NOT NULL AND video_view_count IS NOT NULL)
SELECT metric, count(x) AS pair_count, nullif(corr(x, y), 'NaN') AS rank_correlation
FROM {_METRIC_NAMES} LEFT JOIN ranked USING (metric) WHERE metric <> 'view' GROUP BY ALL"""

RANK_WITHIN_CREATOR = f"""
SELECT video_id, creator_id, rank() OVER by_views AS view_rank,
    percent_rank() OVER by_views AS view_percent_rank,
    (ntile(4) OVER (PARTITION BY creator_id ORDER BY video_view_count DESC, video_id))::INTEGER
        AS view_quartile
FROM {_VIEWED} WINDOW by_views AS (PARTITION BY creator_id ORDER BY video_view_count DESC)"""

CREATOR_PERCENTILES = f"""
SELECT creator_id, count(*) AS video_count, quantile_cont(video_view_count, 0.25) AS p25,
    quantile_cont(video_view_count, 0.5) AS p50, quantile_cont(video_view_count, 0.75) AS p75
FROM {_VIEWED} GROUP BY ALL"""

CREATOR_BREAKOUTS = f"""
SELECT *, avg(video_view_count) OVER own AS creator_mean,
    (video_view_count - creator_mean) / nullif(stddev_samp(video_view_count) OVER own, 0) AS z_score
FROM {_VIEWED} WINDOW own AS (PARTITION BY creator_id)
QUALIFY count(*) OVER own >= 10 AND z_score > 1.5"""

LENGTH_RANK_SUMS = f"""
SELECT video_length_category, sum(place)::BIGINT AS sum_of_ranks, count(*) AS group_size,
    (SELECT count({LENGTH}) FROM videos) AS total_videos,
    sum(place) ** 2 / count(*) AS rank_squared_over_size
FROM (
    SELECT {LENGTH} AS video_length_category,
        rank() OVER (ORDER BY video_view_count NULLS LAST) AS place
    FROM videos)
GROUP BY 1"""

_VIEWS_BY_LENGTH = (
    f"SELECT 1 AS test, {LENGTH} AS segment, video_view_count AS value FROM videos"
)

LENGTH_KRUSKAL = f"""
SELECT coalesce(total, 0)::BIGINT AS video_count, h_min_rank, h, dof, p_value
FROM (SELECT 1 AS test) LEFT JOIN {_kruskal_wallis(_VIEWS_BY_LENGTH)} USING (test)"""

SEGMENT_KRUSKAL_SCREEN = f"""
SELECT dimension, metric, coalesce(total, 0)::BIGINT AS video_count,
    coalesce(group_count, 0) AS group_count, h, p_value
FROM (
    SELECT metric, unnest(['content_type', 'verified_status', 'sentiment']) AS dimension
    FROM {_METRIC_NAMES})
LEFT JOIN {_kruskal_wallis(f"SELECT dimension || metric AS test, * FROM {_SEGMENTED}")}
    ON test = dimension || metric"""

_BY_STATUS = f"""
    SELECT metric AS test, verified_status AS segment, value FROM {_LONG}
    WHERE verified_status IN ('verified', 'not verified')"""


def _mann_whitney(tests: str, rows: str, first_group: str, second_group: str) -> str:
    return f"""
SELECT metric, n1::BIGINT AS n1, n2::BIGINT AS n2, u, z,
    {_chi_square_tail("(z * z)", "1")} AS p_value
FROM (
    SELECT metric, coalesce(sum(n) FILTER (segment = {first_group}), 0) AS n1,
        coalesce(sum(n) FILTER (segment = {second_group}), 0) AS n2,
        coalesce(sum(mean_sum) FILTER (segment = {first_group}), 0) - n1 * (n1 + 1) / 2 AS u,
        n1 * n2 / 12 * (n1 + n2 + 1 - sum(ties) / nullif((n1 + n2) * (n1 + n2 - 1), 0)) AS variance,
        (u - n1 * n2 / 2) / sqrt(nullif(variance, 0)) AS z
    FROM {tests} LEFT JOIN {_rank_sums(rows)} ON test = metric GROUP BY metric)"""


VERIFIED_MANN_WHITNEY = _mann_whitney(
    _METRIC_NAMES, _BY_STATUS, "'verified'", "'not verified'"
)

VERIFIED_CONTENT_CHI_SQUARE = _chi_square("videos", "verified_status", "content_type")

SCORES_EXPORT = f"SELECT * FROM {_SCORED}"

PERFORMANCE_SCORES = f"""
SELECT video_id, {for_each_metric("{name}_z")}, composite_score, high_performing FROM {_SCORED}"""

PERFORMANCE_COHORTS = f"""
SELECT high_performing, count(*) AS video_count, min(composite_score) AS min_score,
    max(composite_score) AS max_score, coalesce(sum(video_view_count), 0)::BIGINT AS total_views
FROM {_SCORED} GROUP BY ALL"""

SENTIMENT_EXPECTED_COUNTS = f"""
SELECT *, expected < 5 AS low_expected FROM {_contingency_cells(_SCORED, "sentiment", "high_performing")}"""

SENTIMENT_INDEPENDENCE = f"""
SELECT video_count, chi2, dof, p_value, low_expected_count
FROM ({_chi_square(_SCORED, "sentiment", "high_performing")})"""

CAPTION_SENTIMENT = rf"""
WITH split AS (
    SELECT video_id, caption, regexp_extract_all(caption, '[\pL'']+') AS tokens
    FROM {DISTINCT_VIDEOS}),
placed AS (
    SELECT video_id, regexp_matches(caption, '\p{{Ll}}') AS has_lower, unnest(tokens) AS written,
        generate_subscripts(tokens, 1) AS place,
        list_position(list_transform(tokens, lambda t: lower(t)), 'but') AS contrast
    FROM split),
weighted AS (
    SELECT video_id, kind,
        (valence + sign(valence) * (
            if(has_lower AND NOT regexp_matches(written, '\p{{Ll}}'), 0.733, 0)
            + if(lag(kind) OVER text = 'booster', lag(valence) OVER text, 0)))
        * if('negator' IN (lag(kind) OVER text, lag(kind, 2) OVER text, lag(kind, 3) OVER text),
            -0.74, 1)
        * CASE WHEN place < contrast THEN 0.5 WHEN place > contrast THEN 1.5 ELSE 1 END AS weight
    FROM placed LEFT JOIN sentiment_lexicon ON token = lower(written)
    WINDOW text AS (PARTITION BY video_id ORDER BY place)),
summed AS (
    SELECT video_id, count(*) AS words, round(sum(weight), 9) AS plain
    FROM weighted WHERE kind = 'word' GROUP BY ALL),
stressed AS (
    SELECT video_id, coalesce(words, 0) AS matched_words,
        coalesce(plain + sign(plain) * 0.292 * least(len(string_split(caption, '!')) - 1, 4), 0)
            AS s
    FROM split LEFT JOIN summed USING (video_id))
SELECT video_id, matched_words, s / sqrt(s * s + 15) AS score,
    CASE WHEN score >= 0.05 THEN 'positive' WHEN score <= -0.05 THEN 'negative' ELSE 'neutral' END
        AS tone
FROM stressed"""

CAPTION_TONE_ENGAGEMENT = f"""
SELECT tone, count(*) AS video_count, sum(high_performing)::BIGINT AS high_count,
    avg(video_view_count) AS mean_views, count(sentiment) AS labelled_count,
    count(*) FILTER (sentiment = tone) AS agreeing_count
FROM {scored_videos_sql(DISTINCT_VIDEOS, DISTINCT_VIDEOS)} JOIN ({CAPTION_SENTIMENT}) USING (video_id)
GROUP BY ALL"""

_BY_FLAG = (
    "SELECT 1 AS test, high_performing AS segment, round(score, 6) AS value FROM toned"
)

TONE_STUDY_JOB = f"""
WITH toned AS MATERIALIZED (
    SELECT tone, score, high_performing
    FROM {scored_videos_sql(DISTINCT_VIDEOS, DISTINCT_VIDEOS)} JOIN ({CAPTION_SENTIMENT}) USING (video_id))
SELECT video_count, (SELECT count(*) FROM toned WHERE high_performing = 1) AS high_count, chi2, dof,
    c.p_value, low_expected_count, u AS score_u, z AS score_z, r.p_value AS score_p_value
FROM ({_chi_square("toned", "tone", "high_performing")}) c,
    ({_mann_whitney("(SELECT 1 AS metric)", _BY_FLAG, "1", "0")}) r"""

# Materializes all pairwise differences between distinct values, so only use it on small tables.
VERIFIED_SHIFT = for_each_metric(
    """(
    WITH counted AS MATERIALIZED (
        SELECT verified_status AS status, {column} AS value, count(*) AS copies
        FROM videos WHERE {column} IS NOT NULL GROUP BY ALL
    ), differences AS MATERIALIZED (
        SELECT a.value - b.value AS gap, sum(sum(a.copies * b.copies)) OVER (ORDER BY gap) AS rank
        FROM counted a, counted b WHERE a.status = 'verified' AND b.status = 'not verified'
        GROUP BY gap
    ), sizes AS (
        SELECT coalesce(sum(copies) FILTER (status = 'verified'), 0)::BIGINT AS n1,
            coalesce(sum(copies) FILTER (status = 'not verified'), 0)::BIGINT AS n2,
            n1 * n2 AS pairs, floor(pairs / 2 - 1.96 * sqrt(pairs * (n1 + n2 + 1) / 12)) AS k
        FROM counted
    )
    SELECT '{name}' AS metric, n1, n2,
        (min(gap) FILTER (2 * rank >= pairs) + min(gap) FILTER (2 * rank > pairs)) / 2 AS shift,
        min(gap) FILTER (k >= 1 AND rank >= k) AS ci_low,
        min(gap) FILTER (k >= 1 AND rank > pairs - k) AS ci_high
    FROM sizes LEFT JOIN differences ON true GROUP BY n1, n2)""",
    " UNION ALL ",
)
