"""Multinomial naive Bayes text classification.

The model is a table with one row per word, so the vocabulary size needs no limit. Training and
prediction each take a single pass using built-in expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.numbers import sum_or_zero
from tallyglass.operators.sentiment import tokens
from tallyglass.operators.skew import Lookup
from tallyglass.session import cut_lineage

# Weights are fixed-point (millionths), so identical texts score the same in any summation order.
WEIGHT_UNITS = 1_000_000

# Sentinel token added once to every text. Its counts are the label counts, so it encodes the prior.
_ANY_TEXT = ""


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model: the labels seen in training and each word's log-likelihood per label."""

    labels: Sequence[str]
    weights: Lookup

    def predict(
        self, df: DataFrame, key_col: str, text_col: str, output_col: str
    ) -> DataFrame:
        """Return one row per key, replacing the text with its most likely label.

        Ties resolve to the first label. Rows with the same key must be exact duplicates. These scale
        all of a key's scores equally, so no shuffle is needed to deduplicate the texts. Unknown
        words are ignored, and a classifier trained on no examples predicts null.
        """
        other_cols = [column for column in df.columns if column != text_col]
        if not self.labels:
            return df.select(
                *other_cols, F.lit(None).cast("string").alias(output_col)
            ).distinct()
        weights = (F.col(f"_weight_{index}") for index in range(len(self.labels)))
        scores = F.array(*(F.sum(weight.cast("decimal(19,0)")) for weight in weights))
        argmax = F.array_position(scores, F.array_max(scores)).cast("int")
        words = self.weights.join_to(df.select(*other_cols, _explode_words(text_col)))
        return words.groupBy(other_cols).agg(
            F.element_at(F.lit(list(self.labels)), argmax).alias(output_col)
        )


def fit_text_classifier(
    train_df: DataFrame,
    key_col: str,
    text_col: str,
    label_col: str,
    labels: Sequence[str],
) -> TextClassifier:
    """Fit a classifier on the rows whose label is in ``labels``, with Laplace smoothing.

    Rows with the same key must be exact duplicates and are weighted to count as one example.
    """
    labelled = train_df.filter(F.col(label_col).isin(*labels))
    duplicates = (
        labelled.groupBy(key_col)
        .agg(F.count("*").alias("_copies"))
        .filter("_copies > 1")
    )
    row_weight = 1 / F.coalesce("_copies", F.lit(1))
    count_exprs = (
        F.round(sum_or_zero(F.when(F.col(label_col) == label, row_weight)))
        for label in labels
    )
    word_counts = cut_lineage(
        Lookup.of(duplicates, [key_col])
        .join_to(labelled, "left")
        .select(label_col, "_copies", _explode_words(text_col))
        .groupBy("_word")
        .agg(F.array(*count_exprs).alias("_counts"))
    )
    counts_by_label = [F.col("_counts")[index] for index in range(len(labels))]
    is_word = F.col("_word") != _ANY_TEXT
    vocab_size, doc_counts, word_totals = word_counts.agg(
        F.count_if(is_word),
        F.max(F.when(~is_word, F.col("_counts"))),
        F.array(*(sum_or_zero(F.when(is_word, count)) for count in counts_by_label)),
    ).first()

    def compute_weight(index: int) -> Column:
        count = counts_by_label[index]
        likelihood = F.when(
            is_word, (count + 1) / (word_totals[index] + vocab_size)
        ).otherwise(count)
        return F.floor(F.log(likelihood) * WEIGHT_UNITS)

    seen_indices = [index for index, count in enumerate(doc_counts or []) if count]
    weights = (
        compute_weight(index).alias(f"_weight_{i}")
        for i, index in enumerate(seen_indices)
    )
    weight_lookup = Lookup.of(word_counts.select("_word", *weights), ["_word"])
    return TextClassifier([labels[index] for index in seen_indices], weight_lookup)


def _explode_words(text_col: str) -> Column:
    words = tokens(F.lower(F.coalesce(text_col, F.lit(""))))
    return F.explode(F.array_append(words, _ANY_TEXT)).alias("_word")
