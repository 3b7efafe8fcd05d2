"""A toxicity classifier trained on confirmed toxic examples and unlabelled text.

Moderation labels some documents as toxic, but the unlabelled remainder contains more positives.
Treating it as clean would train the classifier to miss them. Non-negative positive-unlabelled
(nnPU) learning (Kiryo et al., 2017) corrects for this using the class prior::

    risk = prior * loss(toxic as toxic) + max(0, loss(any as clean) - prior * loss(toxic as clean))

The model is a logistic regression on text alone. Its features are term counts, normalised by the
square root of the text length. Terms are lowercased words and their four- to seven-letter prefixes.
"""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.numbers import as_flag
from tallyglass.llm import tasks
from tallyglass.llm.pieces import StringCache, translate_lists, unpack_ids
from tallyglass.llm.sampling import bounded_sample
from tallyglass.sources.tables import stage

THRESHOLD = 0.7
DEFAULT_PRIOR = 0.05

PREFIX_LENGTHS = (4, 5, 6, 7)
DAMPING_WORDS = 100

# A term is selected as a feature if it is about twice as frequent in positives as in all texts,
# and the log-likelihood ratio of that excess reaches this threshold.
MIN_EVIDENCE = 3.0

# Regularisation penalties are in units of one positive example's loss.
L1_PENALTY, L2_PENALTY = 0.02, 0.1
STEPS, LEARNING_RATE = 300, 0.2

_WORD = re.compile(r"\w+")
_FEATURES_SCHEMA = "array<struct<term: int, value: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model of toxicity with one log-odds weight per term. Prefix terms end in ``*``."""

    terms: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()
    bias: float = -np.inf

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if ``score >= threshold``.

        Each row, including duplicates, is scored independently on its full ``text``. Null and empty
        texts get the lowest score. Input columns are preserved unless an added column has the same
        name. Empty input gives no rows.
        """
        docs = tasks.use_all_cores(docs)
        text = tasks.text_or_empty("text")
        scored_df = tasks.with_computed_column(
            docs, "score", self._score, text, "double"
        )
        return scored_df.withColumn("predicted", as_flag(F.col("score") >= threshold))

    def _score(self, texts: pa.Array) -> pa.Array:
        rows, term_ids, values = _to_coo_entries(_extract_features(self.terms, texts))
        sums = np.bincount(rows, np.array(self.weights)[term_ids] * values, len(texts))
        return pa.array(_sigmoid(sums + self.bias))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    prior: float | None = None,
    max_confirmed: int = 5000,
    max_unlabelled: int = 30_000,
) -> ToxicityModel:
    """Train a model on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    A label of 1 marks a confirmed positive. Labels of 0 are only used to estimate ``prior``, the
    toxic fraction of labelled texts; without any, it falls back to ``DEFAULT_PRIOR``. Training uses
    at most ``max_confirmed`` positives and ``max_unlabelled`` texts sampled from the whole corpus.
    Every term that passes the log-likelihood ratio test on those samples becomes a feature.

    Texts are deduplicated and labelled by majority vote, with ties counted as toxic. Null labels,
    null ids and labels for unknown documents are ignored. If there are no positives, all scores
    are 0.
    """
    docs = docs.select("doc_id", tasks.text_or_empty("text").alias("text")).dropna()
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    texts = _distinct_texts(docs, labels)
    labelled_count, toxic_count = texts.agg(
        F.count("toxic"), F.count_if("toxic")
    ).first()
    if not toxic_count:
        return ToxicityModel()
    prior = prior or (
        toxic_count / labelled_count if toxic_count < labelled_count else DEFAULT_PRIOR
    )

    examples = _sample(docs, texts, max_confirmed, max_unlabelled)
    terms = _select_discriminative_terms(examples)
    features_df = tasks.with_computed_column(
        examples,
        "inputs",
        partial(_extract_features, terms),
        F.col("text"),
        _FEATURES_SCHEMA,
    )
    table = features_df.drop("text").toArrow().sort_by("text_hash")
    flags = (table[name].to_numpy() for name in ("toxic", "is_drawn"))
    *weights, bias = _minimise_risk(
        table["inputs"].combine_chunks(), len(terms), *flags, prior
    )
    term_weights = {term: weight for term, weight in zip(terms, weights) if weight > 0}
    return ToxicityModel(tuple(term_weights), tuple(term_weights.values()), bias)


def is_held_out() -> Column:
    """Flag the third of ``doc_id`` values whose labels are held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _distinct_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each distinct text's hash and majority label, which is null if unlabelled."""
    votes = labels.groupBy("doc_id").agg(
        F.avg(F.col("toxic").cast("int")).alias("toxic")
    )
    joined_df = (
        docs.select("doc_id", "text_hash").distinct().join(votes, "doc_id", "left")
    )
    return stage(
        joined_df.groupBy("text_hash").agg((F.avg("toxic") >= 0.5).alias("toxic"))
    )


def _sample(
    docs: DataFrame, texts: DataFrame, max_confirmed: int, max_unlabelled: int
) -> DataFrame:
    """Sample distinct texts, flagged as in the positive sample, the unlabelled sample, or both."""
    positive_df = bounded_sample(texts.filter("toxic"), "text_hash", max_confirmed)
    unlabelled_df = bounded_sample(
        texts.withColumn("toxic", F.lit(False)), "text_hash", max_unlabelled
    )
    flags = F.max("toxic").alias("toxic"), F.max(~F.col("toxic")).alias("is_drawn")
    sampled_hashes = positive_df.union(unlabelled_df).groupBy("text_hash").agg(*flags)
    sample_df = docs.drop("doc_id").join(F.broadcast(sampled_hashes), "text_hash")
    return stage(sample_df.dropDuplicates(["text_hash"]))


def _select_discriminative_terms(examples: DataFrame) -> tuple[str, ...]:
    """Select all terms overrepresented in positives. The positive sample bounds their number."""
    (toxic_fraction,) = examples.agg(F.avg(F.col("toxic").cast("int"))).first()
    counts = tasks.map_batches(
        examples, _count_document_frequencies, "term string, toxic long, texts long"
    )
    observed = F.sum("toxic")
    expected = F.sum("texts") * toxic_fraction
    is_overrepresented = (observed >= 2) & (
        observed > F.least(2 * expected, (expected + F.sum("texts")) / 2)
    )
    evidence = F.when(
        is_overrepresented, observed * F.log(observed / expected) - observed + expected
    ).alias("evidence")
    selected_df = (
        counts.groupBy("term").agg(evidence).filter(F.col("evidence") >= MIN_EVIDENCE)
    )
    return tuple(
        row.term for row in selected_df.orderBy(F.desc("evidence"), "term").collect()
    )


def _count_document_frequencies(batches: tasks.Batches) -> tasks.Batches:
    """Yield each term's document frequency per slice, among positives and overall."""
    for examples in tasks.sliced(batches, "text"):
        doc_freq, toxic_freq = Counter(), Counter()
        for row in examples.to_pylist():
            terms = set(_extract_terms(set(_WORD.findall(row["text"].lower()))))
            doc_freq.update(terms)
            toxic_freq.update(terms if row["toxic"] else ())
        columns = [
            list(doc_freq),
            [toxic_freq.get(term, 0) for term in doc_freq],
            list(doc_freq.values()),
        ]
        yield pa.record_batch(
            columns, pa.schema({"term": "str", "toxic": "i8", "texts": "i8"})
        )


def _extract_terms(words: Collection[str]) -> list[str]:
    return [
        *words,
        *(f"{word[:n]}*" for word in words for n in PREFIX_LENGTHS if len(word) > n),
    ]


def _build_term_lookup(terms: tuple[str, ...]) -> StringCache:
    """Build a cached lookup from a whitespace-delimited token to the ids of its ``terms``."""
    term_ids = {term: term_id for term_id, term in enumerate(terms)}

    def find_term_ids(token: str) -> list[int]:
        return [
            term_ids[term]
            for term in _extract_terms(_WORD.findall(token.lower()))
            if term in term_ids
        ]

    return StringCache(find_term_ids)


def _extract_features(terms: tuple[str, ...], texts: pa.Array) -> pa.ListArray:
    """Return each text's sparse features: term ids and their length-normalised counts."""
    tokens = pc.ascii_split_whitespace(texts)
    term_ids, sizes = unpack_ids(
        translate_lists(tokens, tasks.get_worker_cached(_build_term_lookup, terms))
    )
    text_indices = np.repeat(np.arange(len(texts)), sizes)
    keys, counts = np.unique(text_indices << 32 | term_ids, return_counts=True)
    rows = keys >> 32
    values = counts / np.sqrt(1 + tasks.list_sizes(tokens)[rows] / DAMPING_WORDS)
    entries = pa.StructArray.from_arrays(
        [keys.astype(np.int32), values], ["term", "value"]
    )
    return tasks.as_lists(entries, np.bincount(rows, minlength=len(texts)))


def _to_coo_entries(features: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Convert features to the row indices, column indices and values of a sparse COO matrix."""
    rows = np.repeat(np.arange(len(features)), tasks.list_sizes(features))
    return rows, *(field.to_numpy() for field in features.flatten().flatten())


def _minimise_risk(
    features: pa.ListArray,
    n_features: int,
    is_toxic: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
) -> list[float]:
    """Minimise the logistic nnPU risk with Adam. Return non-negative weights, then the bias."""
    rows, term_ids, values = _to_coo_entries(features)
    toxic_loss_weights = prior * is_toxic / is_toxic.sum()
    clean_loss_weights = is_unlabelled / is_unlabelled.sum() - toxic_loss_weights
    parameters = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    weights = parameters[:-1]
    moment1 = np.zeros(n_features + 1)
    moment2 = np.zeros(n_features + 1)
    for step in range(1, STEPS + 1):
        log_odds = (
            np.bincount(rows, weights[term_ids] * values, len(features))
            + parameters[-1]
        )
        scores = _sigmoid(log_odds)
        # A negative clean-class risk can only come from overfitting, so reverse its gradient.
        is_overfitting = clean_loss_weights @ np.logaddexp(0, log_odds) < 0
        logit_grads = (
            -clean_loss_weights * scores
            if is_overfitting
            else clean_loss_weights * scores + toxic_loss_weights * (scores - 1)
        )
        gradient = np.append(
            np.bincount(term_ids, logit_grads[rows] * values, n_features),
            logit_grads.sum(),
        )
        gradient[:-1] += (L1_PENALTY + L2_PENALTY * weights) * toxic_loss_weights.max()
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= LEARNING_RATE * (1 - step / STEPS) * direction
        np.maximum(weights, 0, out=weights)
    return parameters.tolist()


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
