"""Test each sentiment rule in isolation, using synthetic texts and a synthetic lexicon."""

import math

import pytest

from tallyglass.operators import skew
from tallyglass.operators.sentiment import score_texts
from tests.awkward_data import LEXICON
from tests.comparison import assert_rows, get_physical_plan
from tests.frames import make_df

# Each case is (text, number of lexicon matches, valence sum before normalisation).
CASES = [
    ("good", 1, 1.9),
    ("so GOOD", 1, 1.9 + 0.733),
    ("SO GOOD", 1, 1.9),
    ("sehr ÜBEL", 1, -2.5 - 0.733),
    ("very bad", 1, -2.2),
    ("barely good", 1, 1.6),
    ("very the good", 1, 1.9),
    ("isn't at all good", 1, 1.9 * -0.74),
    ("not at all that good", 1, 1.9),
    ("not not very GOOD", 1, (1.9 + 0.733 + 0.3) * -0.74),
    ("good BUT bad but good", 3, 0.95),
    ("good!!", 1, 1.9 + 2 * 0.292),
    ("!bad!!!!!!", 1, -1.9 - 4 * 0.292),
    ("good, bad!!!", 2, 0.0),
    ("very MEH!", 1, 0.0),
    ("good2good_good goodness 'good'", 3, 5.7),
    ("filler " * 5000 + "bad", 1, -1.9),
    ("🔥!", 0, 0.0),
    ("", 0, 0.0),
    (None, 0, 0.0),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return make_df(spark, "token string, kind string, valence double", LEXICON)


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(index, text) for index, (text, _, _) in enumerate(CASES)]
    return make_df(spark, "id int, text string", rows + rows[:3])


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_score_texts_applies_sentiment_rules(
    monkeypatch, texts, lexicon, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    expected = []
    for index, (_, match_count, raw_score) in enumerate(CASES):
        label = (
            "positive" if raw_score > 0 else "negative" if raw_score < 0 else "neutral"
        )
        expected.append(
            (index, match_count, raw_score / math.sqrt(raw_score**2 + 15), label)
        )
    assert_rows(score_texts(texts, "id", "text", lexicon), expected)


def test_matches_are_shuffled_once(texts, lexicon):
    plan = get_physical_plan(score_texts(texts, "id", "text", lexicon))
    assert plan.count("Exchange hashpartitioning") == 1
