"""Plain DuckDB SQL equivalents of the functions in ``queries``, with the same names in uppercase."""

NON_CONTINENTS = ("World", "European Union", "International")
NUMBER_TEXT = r"' *[+-]?[0-9]+(\.[0-9]+)? *'"


def parse_count_sql(text: str) -> str:
    """Return a SQL expression that parses a string column as an integer."""
    integer_part = f"TRY_CAST(trim(split_part({text}, '.', 1)) AS BIGINT)"
    return f"CASE WHEN regexp_full_match({text}, {NUMBER_TEXT}) THEN {integer_part} END"


def latest_reports_sql(table: str) -> str:
    """Return a subquery that selects the latest report for each location and date."""
    window_spec = (
        "PARTITION BY location, date ORDER BY reported_at DESC, report_id DESC"
    )
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER ({window_spec}) = 1)"


def _is_invalid_count(text: str) -> str:
    return f"NOT (regexp_full_match({text}, ' *') OR regexp_full_match({text}, {NUMBER_TEXT}))"


_INFECTED = "100 * total_cases::DOUBLE / nullif(population, 0)"
_VACCINATED = "100 * rolling_people_vaccinated::DOUBLE / nullif(population, 0)::DOUBLE"

COUNTRY_ROWS = (
    "SELECT * FROM case_reports WHERE continent IS NOT NULL ORDER BY location, date"
)

BASE_SERIES = """
SELECT location, date, total_cases, new_cases, total_deaths, population
FROM case_reports WHERE continent IS NOT NULL ORDER BY location, date"""

FATALITY_RATE = f"""
SELECT location, date, total_cases, total_deaths,
    CASE WHEN regexp_full_match(total_deaths, {NUMBER_TEXT})
        THEN 100 * TRY_CAST(total_deaths AS DOUBLE) / nullif(total_cases, 0) END AS death_percentage
FROM case_reports WHERE continent IS NOT NULL AND contains(lower(location), 'states')
ORDER BY location, date"""

INFECTION_RATE = f"""
SELECT location, date, population, total_cases, {_INFECTED} AS percent_population_infected
FROM case_reports ORDER BY location, date"""

PEAK_INFECTION = f"""
SELECT location, population, max(total_cases) AS highest_infection_count,
    max({_INFECTED}) AS percent_population_infected
FROM case_reports GROUP BY ALL ORDER BY percent_population_infected DESC"""

INFECTION_TIMELINE = f"""
SELECT location, population, date, max(total_cases) AS highest_infection_count,
    max({_INFECTED}) AS percent_population_infected
FROM case_reports GROUP BY ALL ORDER BY percent_population_infected DESC"""

DEATHS_BY_COUNTRY = f"""
SELECT location, max({parse_count_sql("total_deaths")}) AS total_death_count
FROM case_reports WHERE continent IS NOT NULL GROUP BY ALL ORDER BY total_death_count DESC"""

DEATHS_PER_POPULATION = f"""
SELECT location, date, population, toll AS total_deaths,
    1e6 * toll / population AS deaths_per_million
FROM (SELECT *, {parse_count_sql("total_deaths")} AS toll FROM {latest_reports_sql("case_reports")})
WHERE continent IS NOT NULL AND population > 0 AND toll IS NOT NULL
QUALIFY date = max(date) OVER (PARTITION BY location) ORDER BY deaths_per_million DESC"""

CONTINENT_PEAK_DEATHS = f"""
SELECT continent, max({parse_count_sql("total_deaths")}) AS total_death_count
FROM case_reports WHERE continent IS NOT NULL GROUP BY ALL ORDER BY total_death_count DESC"""

CONTINENT_DEATHS = f"""
SELECT location, sum({parse_count_sql("new_deaths")})::BIGINT AS total_death_count
FROM case_reports
WHERE continent IS NULL AND location NOT IN {NON_CONTINENTS}
GROUP BY ALL ORDER BY total_death_count DESC"""

GLOBAL_TOTALS = f"""
SELECT *, 100 * total_deaths::DOUBLE / nullif(total_cases, 0) AS death_percentage
FROM (
    SELECT sum(new_cases)::BIGINT AS total_cases,
        sum({parse_count_sql("new_deaths")})::BIGINT AS total_deaths
    FROM case_reports WHERE continent IS NOT NULL)"""

DASHBOARD_JOB = f"""
SELECT 'timeline' AS extract_name, location, population, date,
    highest_infection_count AS case_count, NULL::BIGINT AS death_count,
    percent_population_infected AS percentage
FROM ({INFECTION_TIMELINE})
UNION ALL
SELECT 'peak_infection', location, population, NULL, highest_infection_count, NULL,
    percent_population_infected
FROM ({PEAK_INFECTION})
UNION ALL
SELECT 'continent_deaths', location, NULL, NULL, NULL, total_death_count, NULL
FROM ({CONTINENT_DEATHS})
UNION ALL
SELECT 'totals', NULL, NULL, NULL, total_cases, total_deaths, death_percentage
FROM ({GLOBAL_TOTALS})"""

ROLLING_VACCINATIONS = f"""
SELECT continent, location, date, population, new_vaccinations,
    (sum(coalesce({parse_count_sql("new_vaccinations")}, 0)) OVER so_far)::BIGINT
        AS rolling_people_vaccinated
FROM case_reports c JOIN vaccination_reports v USING (location, date)
WHERE continent IS NOT NULL
WINDOW so_far AS (
    PARTITION BY location ORDER BY date, c.report_id, v.report_id ROWS UNBOUNDED PRECEDING)
ORDER BY location, date"""

VACCINATION_COVERAGE = f"""
SELECT *, {_VACCINATED} AS percent_population_vaccinated
FROM ({ROLLING_VACCINATIONS}) ORDER BY location, date"""

STAGED_COVERAGE = f"""
SELECT *, {_VACCINATED} AS percent_population_vaccinated
FROM (
    SELECT continent, location, date::TIMESTAMP AS date, population::DECIMAL(18, 0) AS population,
        doses::DECIMAL(18, 0) AS new_vaccinations,
        (sum(doses) OVER (PARTITION BY location ORDER BY date))::DECIMAL(18, 0)
            AS rolling_people_vaccinated
    FROM case_reports
    JOIN (SELECT location, date, {parse_count_sql("new_vaccinations")} AS doses FROM vaccination_reports)
        USING (location, date))
ORDER BY location, date"""

EXPLORATION_JOB = STAGED_COVERAGE

LATEST_COVERAGE = f"""
SELECT *, 100 * people_vaccinated::DOUBLE / nullif(population, 0) AS percent_population_vaccinated
FROM (
    SELECT location, max(date) AS last_date, last(population ORDER BY date) AS population,
        sum(coalesce({parse_count_sql("new_vaccinations")}, 0))::BIGINT AS people_vaccinated
    FROM {latest_reports_sql("case_reports")} JOIN {latest_reports_sql("vaccination_reports")} USING (location, date)
    WHERE continent IS NOT NULL GROUP BY location)"""

POPULATION_VS_COVERAGE = f"""
SELECT count(*) AS countries,
    nullif(corr(population, percent_population_vaccinated), 'NaN') AS correlation
FROM ({LATEST_COVERAGE}) WHERE population > 0"""

VIEW_QUERY = f"""
SELECT continent, date_trunc('month', date)::DATE AS month_start,
    count(DISTINCT location) AS countries, sum(new_cases)::BIGINT AS new_cases,
    sum({parse_count_sql("new_deaths")})::BIGINT AS new_deaths
FROM case_reports WHERE continent IS NOT NULL AND date >= DATE '2020-10-01' GROUP BY 1, 2"""

REPORT_VALIDATION = f"""
SELECT table_name, report_id, count(*) AS deliveries, verdict
FROM (
    SELECT 'case_reports' AS table_name, report_id,
        CASE
            WHEN {_is_invalid_count("total_deaths")} OR {_is_invalid_count("new_deaths")}
                THEN 'unreadable_count'
            WHEN continent IS NOT NULL AND coalesce(population, 0) <= 0 THEN 'bad_population'
            ELSE 'accepted'
        END AS verdict
    FROM case_reports
    UNION ALL
    SELECT 'vaccination_reports', report_id,
        CASE WHEN {_is_invalid_count("new_vaccinations")} THEN 'unreadable_count' ELSE 'accepted' END
    FROM vaccination_reports)
GROUP BY ALL"""

REPORT_UPSERT = f"""
SELECT location, date, report_id, continent, population, total_cases, new_cases,
    {parse_count_sql("total_deaths")} AS total_deaths, {parse_count_sql("new_deaths")} AS new_deaths, reported_at
FROM {latest_reports_sql("case_reports")}"""

LOCATION_SPELLINGS = r"""
SELECT location, first(location) OVER commonest_first AS usual_location, count(*) AS report_count
FROM (SELECT location FROM case_reports UNION ALL SELECT location FROM vaccination_reports)
GROUP BY location
WINDOW commonest_first AS (
    PARTITION BY lower(trim(regexp_replace(location, '[\s\pZ]+', ' ', 'g')))
    ORDER BY count(*) DESC, location)
QUALIFY location <> usual_location"""


def _normalise_locations(table: str) -> str:
    return f"""(
    SELECT r.* REPLACE (coalesce(usual_location, r.location) AS location)
    FROM {table} r LEFT JOIN ({LOCATION_SPELLINGS}) USING (location))"""


CLEAN_SERIES_JOB = f"""
WITH reports AS (FROM {latest_reports_sql(_normalise_locations("case_reports"))} WHERE continent IS NOT NULL),
doses AS (
    SELECT location, date,
        sum({parse_count_sql("new_vaccinations")}) OVER (PARTITION BY location ORDER BY date) AS so_far
    FROM {latest_reports_sql(_normalise_locations("vaccination_reports"))}
), days AS (
    SELECT location, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM reports GROUP BY location
)
SELECT location, date, report_id IS NOT NULL AS reported,
    last_value(continent IGNORE NULLS) OVER by_day AS continent,
    last_value(if(population > 0, population, NULL) IGNORE NULLS) OVER by_day AS population,
    last_value(total_cases IGNORE NULLS) OVER by_day AS total_cases,
    last_value({parse_count_sql("total_deaths")} IGNORE NULLS) OVER by_day AS total_deaths,
    avg(new_cases) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING) AS avg_new_cases_7d,
    coalesce(so_far, 0)::BIGINT AS total_vaccinations
FROM days LEFT JOIN reports USING (location, date) ASOF LEFT JOIN doses USING (location, date)
WINDOW by_day AS (PARTITION BY location ORDER BY date)"""

_PLAINLY_NAMED = r"""(
    SELECT * REPLACE (lower(trim(regexp_replace(location, '[\s\pZ]+', ' ', 'g'))) AS location)
    FROM case_reports)"""

CONTINENT_DEATHS_PER_POPULATION = f"""
SELECT continent, count(*) AS countries, sum(toll)::BIGINT AS total_death_count,
    sum(people)::BIGINT AS population, 1e6 * sum(toll) / sum(people) AS deaths_per_million
FROM (
    SELECT max({parse_count_sql("total_deaths")}) AS toll,
        arg_max(continent, date) FILTER (population > 0) AS continent,
        arg_max(population, date) FILTER (population > 0) AS people
    FROM {latest_reports_sql(_PLAINLY_NAMED)} r WHERE r.continent IS NOT NULL GROUP BY location)
WHERE toll IS NOT NULL AND people IS NOT NULL GROUP BY continent ORDER BY deaths_per_million DESC"""

ROLLUP_RECONCILIATION = f"""
WITH reports AS {latest_reports_sql("case_reports")},
summed AS (
    SELECT coalesce(continent, 'World') AS area, date, count(*) AS countries,
        sum(new_cases)::BIGINT AS summed_cases
    FROM reports WHERE continent IS NOT NULL GROUP BY GROUPING SETS ((continent, date), (date)))
SELECT s.*, r.new_cases AS reported_cases, r.new_cases - summed_cases AS difference
FROM summed s
LEFT JOIN reports r ON r.continent IS NULL AND r.location = s.area AND r.date = s.date"""

STORED_VIEWS_JOB = f"""
SELECT *, {_VACCINATED} AS percent_population_vaccinated
FROM (
    SELECT *, sum(new_vaccinations) OVER (PARTITION BY location ORDER BY date)::BIGINT
        AS rolling_people_vaccinated
    FROM (
        SELECT location, date, continent, population,
            {parse_count_sql("new_vaccinations")} AS new_vaccinations
        FROM {latest_reports_sql("case_reports")} JOIN {latest_reports_sql("vaccination_reports")} USING (location, date)
    ))"""
