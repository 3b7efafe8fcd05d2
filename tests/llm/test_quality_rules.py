"""Tests for the quality rules. The low-quality texts are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyglass.llm import queries
from tallyglass.llm.quality_rules import QualityRules, calibrate_max_severity
from tallyglass.llm.text_signals import COUNT_COLUMNS, with_text_signals
from tallyglass.llm.toxicity import is_held_out
from tallyglass.operators import skew
from tallyglass.sources.tables import stage
from tests.comparison import assert_rows
from tests.frames import make_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    with_clashing_columns,
)


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_certificate(severities, max_rate, alpha):
    n = len(severities)
    for threshold in sorted({max(severity, 1.0) for severity in severities}):
        n_rejected = sum(severity > threshold for severity in severities)
        p_value = sum(
            math.comb(n, k) * max_rate**k * (1 - max_rate) ** (n - k)
            for k in range(n_rejected + 1)
        )
        if p_value <= alpha:
            return threshold, n, n_rejected, p_value
    return None


def labels(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows)


def make_severity_df(spark, strata):
    rows = [(name, value) for name, values in strata.items() for value in values]
    return make_df(spark, "stratum string, severity double", rows)


def test_counts_and_verdicts_for_edge_case_rows(spark):
    texts = [
        "a b",
        "c a b",
        "a a a a",
        "a b c x a b c",
        "x\r\nx\n x\nx\n\n \n \nx\r",
        "<é> |$|",
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, start=100))
    signals_df = with_text_signals(
        documents(spark, rows).withColumn("lang", F.lit(None))
    )
    result = QualityRules.calibrate(
        signals_df, labels(spark, [(10, 1), (None, 0)])
    ).judge(signals_df)
    expected = [
        (n, *reference_counts(text), n != 10, n == 10, "extra") for n, text in rows
    ]
    assert_rows(
        result.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "document"),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    signals_df = with_text_signals(
        make_df(spark, "doc_id long, lang string, text string", [])
    )
    assert (
        QualityRules.calibrate(signals_df, labels(spark, []))
        .judge(signals_df)
        .isEmpty()
    )


def test_certificates_match_exact_binomial_test_with_ties(spark, either_size):
    rng = np.random.default_rng(0)
    strata = {
        f"{n} texts": rng.exponential(0.5, n).round(1).tolist()
        for n in (5, 43, 44, 400)
    }
    strata["mild"] = [0.2] * 100
    certificates = (
        (name, reference_certificate(values, 0.1, 0.01))
        for name, values in strata.items()
    )
    expected = [
        (name, *certificate) for name, certificate in certificates if certificate
    ]
    assert len(expected) == 3
    assert_rows(
        calibrate_max_severity(make_severity_df(spark, strata), 0.1, 0.01), expected
    )


def test_limit_violation_rate_is_consistent_with_significance_level(spark):
    rng = np.random.default_rng(1)
    strata = {str(i): (1 + rng.random(150)).tolist() for i in range(500)}
    certificates = calibrate_max_severity(
        make_severity_df(spark, strata), 0.1, 0.1
    ).collect()
    true_rates = np.array([2 - row.max_severity for row in certificates])
    assert len(certificates) == 500 and 0.02 < np.mean(true_rates > 0.1) <= 0.1


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_calibrates_thresholds_per_stratum_with_enough_labels(
    spark, monkeypatch, broadcast_bytes
):
    def make_text(doc_id, lang):
        """Generate text such that high-quality code has more symbols than low-quality prose."""
        suffix = ("#" * 8 if lang == "code" else "") + "$$$$" * (doc_id % 5 == 0)
        return " ".join(word + suffix for word in prose(doc_id, 80).split())

    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    langs = list(enumerate(["prose"] * 600 + ["code"] * 600 + ["rare"] * 60))
    rows = [(doc_id, lang, make_text(doc_id, lang)) for doc_id, lang in langs]
    rows += [(doc_id, "rare", rows[-1][2]) for doc_id in range(2001, 4000, 5)]
    docs = with_clashing_columns(
        make_df(spark, "doc_id long, lang string, text string", rows)
    )
    signals_df = stage(with_text_signals(docs))
    label_rows = [(n, int(n % 5 > 0)) for n, lang, _ in rows if n % 2 or lang == "rare"]
    rules = QualityRules.calibrate(signals_df, labels(spark, label_rows))

    certificates = rules.certificates.table.collect()
    assert {row.stratum for row in certificates} == {"prose", "code"}
    assert all(row.p_value <= 0.05 / 3 for row in certificates)
    rejected = rules.judge(signals_df).filter("NOT kept").collect()
    assert {row.doc_id for row in rejected} == set(range(0, 1200, 5))
    assert all("symbols" in row.failed_rules.split(",") for row in rejected)


def test_accuracy_on_held_out_labels(spark, large_data):
    signals_df = stage(
        with_text_signals(spark.read.parquet(f"{large_data}/documents.parquet")).drop(
            "text"
        )
    )
    labels_df = spark.read.parquet(f"{large_data}/labels.parquet")
    result = QualityRules.calibrate(signals_df, labels_df.filter(~is_held_out())).judge(
        signals_df
    )
    held_out_df = result.filter("NOT base_failed").join(
        labels_df.filter(is_held_out()), "doc_id"
    )
    rejection_rates = (
        held_out_df.groupBy("lang", "quality")
        .agg(F.avg(1 - F.col("kept").cast("int")))
        .collect()
    )
    assert all(
        rate <= 0.05 if quality else rate > 0.5 for _, quality, rate in rejection_rates
    ), rejection_rates


def test_query_matches_brute_force_counts_and_rejects_low_quality_text(
    spark, medium_data
):
    result = queries.quality_verdicts(spark, medium_data)
    docs = read_stored_rows(medium_data, "documents", "doc_id", "text")
    rows = [(n, reference_counts(text)) for n, text in docs]
    expected = [
        (n, *counts, counts[0] < 50 or 2 * counts[4] > counts[0]) for n, counts in rows
    ]
    assert_rows(result.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected)
    outcomes = {
        tuple(row) for row in result.select("base_failed", "kept").distinct().collect()
    }
    assert outcomes == {(True, False), (False, False), (False, True)}
