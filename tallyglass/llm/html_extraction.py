"""Extract the main text of web pages using a minimum cut between content and boilerplate.

Each text block is a graph node. The classifier's log-odds that the block is content set its source
or sink capacity. Edges connect blocks that are consecutive or close in the DOM, so maximum flow
finds the labelling that best fits both the scores and the page structure: a short line inside an
article is kept, while a well-formed sentence among menus is dropped.

The classifier needs no manual labels. It is trained on pages that explicitly mark up their article
and generalises to pages that do not.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.llm import tasks
from tallyglass.llm.html_blocks import parse_page
from tallyglass.llm.html_layout import INITIAL_WEIGHTS, Layout
from tallyglass.llm.min_cut import find_source_side
from tallyglass.llm.sampling import bounded_sample

# Per-block L2 regularisation strength, applied to the distance from the initial weights.
L2_PENALTY = 0.05
NEWTON_STEPS = 12

# Scale factor for converting log-odds to integer capacities.
_RESOLUTION = 100


@dataclass(frozen=True)
class Extractor:
    """Main-text extractor holding the block classifier's weights in ``INITIAL_WEIGHTS`` order."""

    weights: tuple[float, ...] = tuple(INITIAL_WEIGHTS.values())

    @classmethod
    def fit(
        cls, pages: DataFrame, max_pages: int = 1000, max_blocks: int = 100
    ) -> "Extractor":
        """Train on up to ``max_pages`` of ``pages`` (page_id, html) and ``max_blocks`` per page.

        Falls back to the initial weights if no sampled page marks up its article.
        """
        sampled_ids = F.broadcast(
            bounded_sample(pages.select("page_id").dropna(), "page_id", max_pages)
        )
        sample = (
            pages.join(sampled_ids, "page_id")
            .groupBy("page_id")
            .agg(F.min("html").alias("html"))
        )
        build_examples = partial(_build_training_examples, max_blocks)
        markup = tasks.text_or_empty("html")
        examples = tasks.with_computed_column(
            sample, "examples", build_examples, markup, "array<double>"
        ).drop("html")
        values = (
            examples.toArrow().sort_by("page_id")["examples"].combine_chunks().flatten()
        )
        train_data = values.to_numpy().reshape(-1, len(INITIAL_WEIGHTS) + 1)
        return (
            cls(_fit_logistic(train_data[:, :-1], train_data[:, -1]))
            if len(train_data)
            else cls()
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a ``text`` column with the content blocks of the full ``html``, joined by blank lines.

        The text is empty if the page is null or has no content. A block is dropped if both labels
        have equal cost. Rows are processed independently, including duplicates. An existing
        ``text`` column is replaced and all others are preserved. Empty input returns no rows.
        """
        pages = tasks.use_all_cores(pages)
        markup = tasks.text_or_empty("html")
        return tasks.with_computed_column(
            pages, "text", self._main_texts, markup, "string"
        )

    def main_text(self, markup: str) -> str:
        """Extract the main text of a single page."""
        layout = Layout(parse_page(markup))
        if not layout.blocks:
            return ""
        log_odds = np.array(layout.features(), float) @ self.weights
        terminal_capacities = np.rint(log_odds * _RESOLUTION).astype(int).tolist()
        edges = ((a, b, round(cost * _RESOLUTION)) for a, b, cost in layout.ties())
        labelled = zip(layout.blocks, find_source_side(terminal_capacities, edges))
        return "\n\n".join(block.text for block, is_content in labelled if is_content)

    def _main_texts(self, markups: pa.Array) -> pa.Array:
        return pa.array(map(self.main_text, markups.to_pylist()), pa.string())


def _build_training_examples(max_blocks: int, markups: pa.Array) -> pa.Array:
    """Return one flat array per page with the features and labels of evenly spaced blocks."""
    examples = []
    for layout in map(Layout, map(parse_page, markups.to_pylist())):
        features, labels = layout.features(), list(layout.marked_labels())
        sampled_labels = labels[:: len(labels) // max_blocks + 1]
        examples.append(
            [
                float(x)
                for index, label in sampled_labels
                for x in (*features[index], label)
            ]
        )
    return pa.array(examples, pa.list_(pa.float64()))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit logistic regression with Newton's method, regularised towards the initial weights."""
    weights = initial_weights = np.array(list(INITIAL_WEIGHTS.values()))
    for _ in range(NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (probs - labels) / len(labels) + L2_PENALTY * (
            weights - initial_weights
        )
        hessian = (features.T * probs * (1 - probs)) @ features / len(labels)
        weights = weights - np.linalg.solve(
            hessian + L2_PENALTY * np.eye(len(initial_weights)), gradient
        )
    return tuple(weights.tolist())
