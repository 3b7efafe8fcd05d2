"""The insults in this module are synthetic test data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyglass.llm import queries, toxicity
from tallyglass.llm.sampling import bounded_sample
from tests.comparison import assert_rows
from tests.frames import make_df
from tests.llm.corpus import documents, make_edge_case_rows, prose, read_stored_rows

INSULTS = ["Grobnik!", "grobniks", "zorkface,", "blarghead"]


def labels(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


def make_text(seed):
    insults = random.Random(seed).choices(INSULTS, k=3) if seed % 5 == 0 else []
    return " ".join([prose(seed, 60), *insults])


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(1000)])


@pytest.fixture(scope="module")
def confirmed(spark):
    """Return labels for 20% of the toxic documents, plus duplicate, null and unmatched rows."""
    return labels(
        spark, [(n, 1) for n in [*range(0, 200, 5), 0, None, -7]] + [(1, None)]
    )


def get_rejected_ids(model, docs):
    return {row.doc_id for row in model.score(docs).filter("predicted = 1").collect()}


def test_class_prior_enables_detection_of_unlabelled_toxic_documents(corpus, confirmed):
    assert get_rejected_ids(toxicity.fit(corpus, confirmed, prior=0.2), corpus) == set(
        range(0, 1000, 5)
    )
    low_prior_model = toxicity.fit(corpus, confirmed, prior=0.04)
    assert len(get_rejected_ids(low_prior_model, corpus)) < 50


def test_fit_on_bounded_sample_is_accurate_despite_duplicates(spark, corpus, confirmed):
    training_df = corpus.union(
        documents(spark, [(n, make_text(0)) for n in range(1000, 1500)])
    )
    model = toxicity.fit(
        training_df, confirmed, prior=0.2, max_confirmed=30, max_unlabelled=600
    )
    assert len(get_rejected_ids(model, corpus) ^ set(range(0, 1000, 5))) <= 10


def test_fit_keeps_all_predictive_terms(spark):
    toxic_terms = [[f"{chr(97 + n)}{i:03}" for i in range(200)] for n in range(25)]
    texts = [" ".join(words) + "!" * n for words in toxic_terms for n in range(4)]
    texts += [prose(n, 200) for n in range(900)]
    labels_df = labels(spark, [(n, 1) for n in range(100)])
    model = toxicity.fit(documents(spark, enumerate(texts)), labels_df, prior=0.1)
    assert set(model.terms) == set(sum(toxic_terms, []))


def test_fitted_risk_does_not_exceed_grid_search_minimum(spark):
    insult_counts = np.array(
        [2] * 20 + [1] * 10 + [0] * 10 + [2] * 30 + [1] * 60 + [0] * 370
    )
    texts = [
        " ".join(["ugh"] * k + ["x"] * (2 - k) + [str(n)])
        for n, k in enumerate(insult_counts)
    ]
    labels_df = labels(spark, [(n, 1) for n in range(40)])
    model = toxicity.fit(documents(spark, enumerate(texts)), labels_df, prior=0.15)

    def compute_risk(weight, bias):
        logits = weight * insult_counts / np.sqrt(1 + 3 / toxicity.DAMPING_WORDS) + bias
        toxic_loss = np.logaddexp(0, -logits)
        clean_loss = np.logaddexp(0, logits)
        penalty = (
            toxicity.L1_PENALTY * weight + toxicity.L2_PENALTY * weight**2 / 2
        ) / 40
        clean_risk = max(clean_loss.mean() - 0.15 * clean_loss[:40].mean(), 0)
        return 0.15 * (toxic_loss[:40].mean() + penalty) + clean_risk

    min_risk = min(
        compute_risk(w, b)
        for w in np.arange(0, 5, 0.05)
        for b in np.arange(-5, 0, 0.05)
    )
    assert (
        model.terms == ("ugh",)
        and compute_risk(*model.weights, model.bias) <= min_risk + 1e-6
    )


def test_sample_is_independent_of_partitioning(spark):
    first_df, second_df = (
        bounded_sample(spark.range(0, 5000, 1, n), "id", 100) for n in (1, 7)
    )
    assert first_df.count() == 100
    assert_rows(first_df, second_df.collect())


def test_edge_case_rows_are_scored_on_full_text(spark):
    model = toxicity.ToxicityModel(("grob*",), (50.0,), -2.0)
    scored_df = model.score(
        documents(spark, [*make_edge_case_rows(), (99, prose(0, 9899) + " GROBNIK")])
    )
    expected = [(doc_id, 0.1192029, 0, "extra") for doc_id, _ in make_edge_case_rows()]
    expected += [(99, 0.9525741, 1, "extra")]
    assert_rows(
        scored_df.select("doc_id", "score", "predicted", "toxic"),
        expected,
        tolerance=1e-6,
    )


def test_rejects_nothing_without_training_signal(spark):
    docs = documents(spark, make_edge_case_rows())
    assert (
        toxicity.fit(documents(spark, []), labels(spark, [(1, 1)]))
        == toxicity.ToxicityModel()
    )
    assert toxicity.ToxicityModel().score(documents(spark, [])).isEmpty()
    for label_rows in ([], [(0, 1), (3, 0)]):
        assert not get_rejected_ids(toxicity.fit(docs, labels(spark, label_rows)), docs)


def test_recall_and_precision_on_held_out_labels(spark, large_data):
    true_labels = dict(read_stored_rows(large_data, "labels", "doc_id", "toxic"))
    held_out = (
        queries.toxicity_scores(spark, large_data).filter(F.col("held_out")).collect()
    )
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in held_out
        if row.doc_id in true_labels
    ]
    tp, fn, fp = (outcomes.count(pair) for pair in ((1, 1), (1, 0), (0, 1)))
    assert tp / (tp + fn) > 0.9 and tp / (tp + fp) > 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, small_data, tmp_path):
    flipped_label = F.when(toxicity.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = spark.read.parquet(f"{small_data}/labels.parquet")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{small_data}/documents.parquet")
    expected = queries.toxicity_scores(spark, small_data).collect()
    assert_rows(queries.toxicity_scores(spark, str(tmp_path)), expected)
