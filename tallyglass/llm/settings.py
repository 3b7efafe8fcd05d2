"""Production settings and readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyglass.llm.toxicity import is_held_out
from tallyglass.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2
PACKING_END_ID = 0
WHITENED_COMPONENTS = 4

# Top-k search returns NEIGHBOURS results for each vector whose ID is a multiple of QUERY_EVERY.
NEIGHBOURS, QUERY_EVERY = 5, 50

# URL filter rules as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` with its stored schema."""
    return spark.read.parquet(table_path(data_dir, table))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for training, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
