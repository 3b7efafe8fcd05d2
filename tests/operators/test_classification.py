"""Test Naive Bayes against a reference implementation, using synthetic texts."""

import math
import random
from collections import Counter

import pytest

from tallyglass.operators import skew
from tallyglass.operators.classification import fit_text_classifier
from tests.comparison import assert_rows
from tests.frames import make_df

WORDS = ["ja", "nein", "doch", "über", "isn't", "夜"]


def reference_predict_label(examples, text):
    def compute_log_score(label):
        class_texts = [
            words for words, example_label in examples if example_label == label
        ]
        counts = Counter(" ".join(class_texts).split())
        known_words = [word for word in (text or "").lower().split() if word in WORDS]
        smoothed_total = counts.total() + len(WORDS)
        return math.log(len(class_texts)) + sum(
            math.log((counts[word] + 1) / smoothed_total) for word in known_words
        )

    return max("ab", key=compute_log_score)


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_predictions_match_reference_naive_bayes(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, k=n % 7)) for n in range(71)]
    examples = [(text, rng.choice("ab")) for text in texts[:31]]
    test_rows = list(enumerate([*map(str.upper, texts[31:]), "unknown", None]))

    rows = [
        (n, *row) for n, row in enumerate([*examples, ("ja", "other"), ("ja", None)])
    ]
    training_df = make_df(
        spark, "id int, text string, label string", rows + rows[5:6] * 20
    )
    classifier = fit_text_classifier(
        training_df, "id", "text", "label", ["a", "unseen", "b"]
    )
    duplicated_df = make_df(spark, "id int, text string", test_rows * 2)
    predictions_df = classifier.predict(duplicated_df, "id", "text", "label")
    expected = [
        (key, reference_predict_label(examples, text)) for key, text in test_rows
    ]
    assert {label for _, label in expected} == set(classifier.labels) == {"a", "b"}
    assert_rows(predictions_df, expected)
