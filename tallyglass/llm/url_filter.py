"""Allow or block URLs by host and path rules, using only Spark SQL functions.

Rules are keyed by ``host + path``. Each URL generates one candidate key per rule shape: a number of
trailing host labels and a path prefix length. A Bloom filter cascade built over all candidate keys
in the corpus identifies exactly which are rules, and a second cascade over the rules identifies
which block. Pages are never joined or shuffled, so host skew adds no cost.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import array_literal
from tallyglass.llm.bloom_cascade import BloomCascade
from tallyglass.session import run_steps_concurrently
from tallyglass.sources.tables import stage

ALLOW, BLOCK = "allow", "block"

# Cascades are serialised with every task. This limit keeps each one below 10 MB.
RULES_PER_PASS = 1_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Match each ``url`` against ``rules`` (host, path, verdict); add host, path, rule and verdict.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#`` and is lowercased (ASCII only);
    the path follows it up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    A rule matches its host and all subdomains by path prefix. The longest rule takes precedence,
    with ties broken by longer host; a rule listed with both verdicts blocks. If none matches,
    ``rule`` is null and the verdict is ``default``. A null rule path is treated as empty. Rules
    with no host, an unknown verdict, or a non-empty path not starting with ``/`` are ignored. Rule
    sets larger than ``rules_per_pass`` are applied in multiple passes, with the same result.

    Every row is classified, including duplicates. Input columns are preserved unless an added
    column has the same name. Empty input gives no rows.
    """
    url = F.coalesce("url", F.lit(""))
    classified_df = pages.withColumns(
        {
            "host": _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
            "rule": F.lit(None).cast("string"),
            "verdict": F.lit(default),
        }
    )
    rule_keys, page_count = run_steps_concurrently(
        pages.sparkSession, lambda: stage(_prepare_rule_keys(rules)), pages.count
    )
    pass_count = math.ceil(rule_keys.count() / rules_per_pass)
    for pass_index in range(pass_count):
        pass_rules = rule_keys.filter(
            F.pmod(F.xxhash64("key"), F.lit(pass_count)) == pass_index
        )
        classified_df = _apply_rules(
            stage(classified_df) if pass_index else classified_df,
            page_count,
            pass_rules,
        )
    return classified_df


def _prepare_rule_keys(rules: DataFrame) -> DataFrame:
    """Return (key, shape, blocks) for each distinct valid rule."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    shape = F.array(F.size(F.split(host, r"\.")), F.length(path))
    return (
        rules.filter(host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)"))
        .filter(F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(F.concat(host, path).alias("key"), shape.alias("shape"))
        .agg(F.max(F.col("verdict") == BLOCK).alias("blocks"))
    )


def _apply_rules(pages: DataFrame, page_count: int, rules: DataFrame) -> DataFrame:
    """Update rule and verdict where a match in ``rules`` takes precedence over the current rule."""
    shapes = rules.groupBy("shape").count().collect()

    def build_key(shape: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape[0]
        )
        return F.concat(host_suffix, F.substring("path", 1, shape[1]))

    candidate_keys = F.transform(
        array_literal([shape for shape, _ in shapes], "array<int>"), build_key
    )
    universe = pages.select(F.explode(candidate_keys).alias("key"))
    rule_filter, block_filter = run_steps_concurrently(
        pages.sparkSession,
        lambda: BloomCascade.build(rules, universe, page_count * len(shapes)),
        lambda: BloomCascade.build(
            rules.filter("blocks"), rules, sum(n for _, n in shapes)
        ),
    )

    def build_match(key: Column) -> Column:
        return _rule_precedence(
            key, F.when(block_filter.contains(key), BLOCK).otherwise(ALLOW)
        )

    matches = F.transform(F.filter(candidate_keys, rule_filter.contains), build_match)
    current_match = F.array(_rule_precedence(F.col("rule"), F.col("verdict")))
    best_match_df = pages.withColumn(
        "rule", F.array_max(F.concat(matches, current_match))
    )
    return best_match_df.withColumns(
        {"rule": F.col("rule.key"), "verdict": F.col("rule.verdict")}
    )


def _rule_precedence(key: Column, verdict: Column) -> Column:
    """Wrap a rule in a struct that sorts by precedence."""
    size = F.length(key)
    host_size = F.length(F.substring_index(key, "/", 1))
    fields = {"size": size, "host_size": host_size, "key": key, "verdict": verdict}
    return F.struct([value.alias(name) for name, value in fields.items()])


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
