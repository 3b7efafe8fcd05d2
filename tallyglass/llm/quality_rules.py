"""Quality rules with thresholds calibrated to bound the false rejection rate at a given confidence.

Thresholds that suit one language can reject nearly all of another: German words are long, and
Chinese has no spaces. Each *stratum* is therefore calibrated separately, on two labelled splits:

1. The *design* split proposes, for each rule, the threshold with the highest net gain (bad minus
   good documents rejected). Rules with no gain are disabled. A document's *severity* is its largest
   ratio of score to proposed threshold, so the proposed thresholds reject any severity above 1.
2. Severity limits are then tested on the good documents of the *holdout* split, in descending order
   down to 1. A limit passes if an exact binomial test rules out a false rejection rate above the
   maximum. The proposed thresholds are relaxed to the strictest limit that passed.

Fixed-sequence testing needs no multiple-testing correction within a stratum (Angelopoulos et al.,
Learn then Test, 2021), and the rules are tested jointly. A Bonferroni correction across strata
makes all guarantees hold simultaneously. A stratum with too few labels to pass any test gets no
thresholds, so the calibrated rules reject none of its documents.

Both splits use all their labels. Scores are ranked in slices, so a stratum can be of any size.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import named, unpivot_columns
from tallyglass.functions.distributions import binomial_lower_tail
from tallyglass.llm import tasks
from tallyglass.operators.running import RunningSum, with_running_sums
from tallyglass.operators.skew import Lookup
from tallyglass.sources.tables import stage

# SQL score expressions over the ``text_signals`` counts. Must be non-negative; higher is worse.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_words)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "long_words": "try_divide(word_chars, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
}

# Fixed thresholds for the base rules, which are applied before calibration.
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50

# About one in this many labelled texts is assigned to the design split.
DESIGN_SPLIT_MODULUS = 3
UNKNOWN_STRATUM = "und"


def fails_base_rules() -> Column:
    """Return a predicate on the text signals that flags short or mostly repetitive documents."""
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return (F.col("n_words") < MIN_WORDS) | is_repetitive


@dataclass(frozen=True)
class QualityRules:
    """Quality rules, the stratum column name, and the calibration results for each stratum.

    Each row of ``certificates`` has a ``<rule>_proposal`` per rule and the ``max_severity`` that
    multiplies them to give the final thresholds. It also records the holdout test: the number of
    ``good_texts``, the ``false_rejections`` among them and the ``p_value``.
    """

    rules: Mapping[str, str]
    stratum: str
    certificates: Lookup

    @classmethod
    def calibrate(
        cls,
        signals: DataFrame,
        labels: DataFrame,
        *,
        stratum: str = "lang",
        max_false_rejection: float = 0.05,
        confidence: float = 0.95,
        rules: Mapping[str, str] = RULES,
    ) -> "QualityRules":
        """Calibrate thresholds from ``with_text_signals`` output and ``labels`` (doc_id, quality).

        At the given ``confidence``, no stratum rejects more than ``max_false_rejection`` of its
        good texts (quality 1) that pass the base rules, provided that labels were sampled randomly.

        Duplicate texts count once and take the majority label; ties count as good. Null labels,
        null IDs and labels with no matching document are ignored. A null stratum becomes 'und'.
        Empty documents or labels tables produce no thresholds.
        """
        if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
            raise ValueError(
                "max_false_rejection and confidence must lie between 0 and 1"
            )
        passing = signals.filter(~fails_base_rules())
        scored = passing.select(
            "doc_id", "text_hash", *_stratum_and_scores(stratum, rules)
        )
        texts = stage(_labelled_texts(scored, labels))
        is_design = F.pmod("text_hash", F.lit(DESIGN_SPLIT_MODULUS)) == 0
        proposals = Lookup.of(
            _propose_thresholds(texts.filter(is_design), rules), ["stratum"]
        )

        holdout = proposals.join_to(texts.filter(~is_design & F.col("is_good")))
        severities = holdout.select(
            "stratum", F.array_max(_score_ratios(rules)).alias("severity")
        )
        alpha = (1 - confidence) / max(proposals.table.count(), 1)
        calibrated = proposals.table.join(
            calibrate_max_severity(severities, max_false_rejection, alpha), "stratum"
        )
        return cls(rules, stratum, Lookup.of(calibrated, ["stratum"]))

    def judge(self, signals: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``failed_rules`` (comma-separated calibrated rules) and ``kept``.

        A score equal to its threshold passes. Null and empty texts fail the base rules. Every row
        is evaluated, including duplicates. Input columns are kept unless a new one replaces them.
        """
        document = tasks.row_as_struct(signals).alias("document")
        scored = signals.select(
            document, *_stratum_and_scores(self.stratum, self.rules)
        )
        ratios = _score_ratios(self.rules)
        max_severity = F.col("max_severity")
        failed_rules = (
            F.when(ratios[i] > max_severity, rule) for i, rule in enumerate(self.rules)
        )
        annotated = F.col("document").withField(
            "failed_rules", F.concat_ws(",", *failed_rules)
        )
        passes_all_rules = ~fails_base_rules() & (F.col("failed_rules") == "")
        return (
            self.certificates.join_to(scored, "left")
            .select(annotated.alias("document"))
            .select("document.*")
            .withColumns({"base_failed": fails_base_rules(), "kept": passes_all_rules})
        )


def calibrate_max_severity(
    severities: DataFrame, max_false_rejection: float, alpha: float
) -> DataFrame:
    """Return each stratum's strictest ``max_severity`` that passes the binomial test at ``alpha``.

    ``severities`` has the stratum and severity of each good text. Limits below 1 are not tested.
    Higher limits reject fewer texts, so every limit above a passing one also passes.
    """
    severity = F.greatest("severity", F.lit(1.0)).alias("max_severity")
    counts = severities.groupBy("stratum", severity).count()
    running = RunningSum("texts", F.col("count"), group_keys=1)
    n_good = F.col(running.total)
    n_rejected = F.col(running.total) - F.col(running.before) - F.col("count")
    p_value = binomial_lower_tail(n_rejected, n_good, max_false_rejection).alias(
        "p_value"
    )
    test_fields = (
        "max_severity",
        n_good.alias("good_texts"),
        n_rejected.alias("false_rejections"),
        p_value,
    )
    return (
        with_running_sums(counts, ["stratum", "max_severity"], [running])
        .filter(n_rejected < max_false_rejection * n_good)
        .select("stratum", F.struct(*test_fields).alias("test"))
        .filter(F.col("test.p_value") <= alpha)
        .groupBy("stratum")
        .agg(F.min("test").alias("test"))
        .select("stratum", "test.*")
    )


def _stratum_and_scores(stratum: str, rules: Mapping[str, str]) -> list[Column]:
    stratum_col = F.coalesce(
        named(stratum).cast("string"), F.lit(UNKNOWN_STRATUM)
    ).alias("stratum")
    return [
        stratum_col,
        *(F.expr(sql).cast("double").alias(f"{r}_score") for r, sql in rules.items()),
    ]


def _score_ratios(rules: Mapping[str, str]) -> Column:
    return F.array(
        *(F.col(f"{rule}_score") / F.col(f"{rule}_proposal") for rule in rules)
    )


def _labelled_texts(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per labelled text and stratum, with scores and a majority-vote ``is_good``."""
    votes = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("int")).alias("vote"))
        .dropna()
    )
    grouped = (
        scored.distinct().join(votes, "doc_id").groupBy(scored.drop("doc_id").columns)
    )
    return grouped.agg((F.avg("vote") >= 0.5).alias("is_good"))


def _propose_thresholds(design: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return each rule's most lenient threshold with maximum net gain, midway between scores."""
    rule_scores = unpivot_columns(
        {rule: f"{rule}_score" for rule in rules}, "rule", "score"
    )
    gain = F.sum(F.when(F.col("is_good"), -1).otherwise(1)).alias("gain")
    keys = ["stratum", "rule", "score"]
    gains = (
        design.select("stratum", "is_good", rule_scores)
        .dropna()
        .groupBy(keys)
        .agg(gain)
    )

    running = RunningSum("gain", F.col("gain"), group_keys=2)
    tail_gain = (F.col(running.total) - F.col(running.before)).alias("gain")
    first_rejected = F.max(F.struct(tail_gain, "score"))
    last_accepted = F.max(F.struct((tail_gain - F.col("gain")).alias("gain"), "score"))
    midpoint = (
        last_accepted.score + F.greatest(first_rejected.score, last_accepted.score)
    ) / 2
    best = (
        with_running_sums(gains, keys, [running])
        .groupBy("stratum", "rule")
        .agg(
            F.when((last_accepted.gain > 0) & (midpoint > 0), midpoint).alias(
                "proposal"
            )
        )
        .dropna()
    )
    pivot_cols = {
        rule: F.when(F.col("rule") == rule, F.col("proposal")) for rule in rules
    }
    return best.groupBy("stratum").agg(
        *(F.max(pivot_cols[r]).alias(f"{r}_proposal") for r in rules)
    )
