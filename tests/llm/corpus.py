"""Small test corpora and simple, unoptimized reference implementations of the operators."""

import random
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyglass.llm.settings import TOKENIZER
from tallyglass.llm.vocabularies import read_vocabulary
from tests.frames import make_df

# The operators' output and intermediate column names, plus one name that needs quoting.
CLASHING_NAMES = """
    id ids row root fingerprint component_id score predicted secrets decoded start length piece
    offset sequence_id vector codes rank host rule verdict key toxic document a.b""".split()


def prose(seed: int, num_words: int) -> str:
    """Generate synthetic text that varies with the seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sa vel or in the".split()
    syllable_counts = (rng.randint(1, 3) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices(syllables, k=count)) for count in syllable_counts
    )


# Synthetic texts that deliberately exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "It's 12,345.6 o'clock!!! <|endoftext|> they'LL see…  \n\n end ",
    "ÀÉÎõü straße STRASSE ΟΔΟΣ İstanbul J\N{COMBINING CARON} e\N{COMBINING ACUTE ACCENT}, x',",
    "no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}\x1c\x85\x00 日本語のテキスト 👩‍👩‍👧 a😀b",
    "a" * 5000,
    "la " * 70_000,
    prose(1, 80_000),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows, with extra columns to test name collisions."""
    return with_clashing_columns(make_df(spark, "doc_id long, text string", list(rows)))


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case texts with ids, plus a duplicate row and a row with a null id."""
    return [*enumerate(EDGE_CASE_TEXTS), (4, EDGE_CASE_TEXTS[4]), (None, "one")]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra")))


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


@cache
def library_tokenizer(file: str = TOKENIZER) -> Tokenizer:
    return Tokenizer.from_buffer(read_vocabulary(file))


@cache
def library_ids(text: str | None, end_id: int) -> np.ndarray:
    token_ids = library_tokenizer().encode(text or "", add_special_tokens=False).ids
    return np.array([*token_ids, end_id], "<u4")
