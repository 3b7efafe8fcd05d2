import random
from collections import Counter

from tallyglass.llm.text_signals import WINDOW_BATCH_SIZE, with_text_signals
from tests.frames import make_df


def test_counts_repeated_words_across_window_batches(spark):
    words = random.Random(0).choices(
        [f"{n:x}" for n in range(250)], k=WINDOW_BATCH_SIZE + 1000
    )
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    repeat_positions = {
        i + n
        for i, window in enumerate(windows)
        if counts[window] > 1
        for n in range(3)
    }
    actual = (
        with_text_signals(make_df(spark, "text string", [(" ".join(words),)]))
        .drop("text")
        .first()
    )
    assert (actual.n_words, actual.n_repeat_words) == (
        len(words),
        len(repeat_positions),
    )
