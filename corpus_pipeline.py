"""Process raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage reads the previous stage's Parquet output, so executor loss only affects the current
stage, and an interrupted run resumes after the last completed stage. Every stage accepts empty
input, and all but the last pass extra columns through unchanged, regardless of their names.
"""

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.functions.numbers import or_zero
from tallyglass.llm import packing, secret_scan, simhash, toxicity
from tallyglass.llm.settings import (
    PACKING_END_ID,
    TOKENIZER,
    read_corpus_table,
    training_labels,
)
from tallyglass.llm.tasks import row_as_struct
from tallyglass.session import build_session, generate_output_path
from tallyglass.sources.files import Folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and drop the documents it flags.

    Duplicate rows get the same prediction. Null and empty texts get the lowest score and are kept.
    If no document is labelled toxic, all rows are kept.
    """
    model = toxicity.fit(docs, training_labels(spark, sf_dir))
    scored = model.score(docs.select("text", row_as_struct(docs).alias("document")))
    return scored.filter(F.col("predicted") == 0).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the document with the smallest id.

    Null and blank texts form one group. Rows with a null id are kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and adjust ``n_chars``, if present, by the change in text length.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged.
    """
    if "n_chars" not in docs.columns:
        return secret_scan.redact_secrets(docs)
    length = or_zero(F.length("text"))
    redacted = secret_scan.redact_secrets(
        docs.withColumn("n_chars", F.col("n_chars") - length)
    )
    return redacted.withColumn("n_chars", F.col("n_chars") + length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning each piece's position and token ids in sequence order.

    All rows are packed, including duplicates. Null or empty text yields only the end token.
    """
    packed = packing.pack_documents(docs, TOKENIZER, PACKING_END_ID)
    piece_cols = "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    return packed.select(*piece_cols, "sequence_id", "offset", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes to a new subdirectory of ``output_dir`` (by default, a new directory on shared
    storage), followed by a ``<stage>.json`` manifest with the subdirectory and row count. Stages
    with a manifest are skipped. Resuming fails if the ``documents`` or ``labels`` files have
    changed, because the output of completed stages would be stale.
    """
    output_dir = output_dir or generate_output_path(spark, "corpus")
    output = Folder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    checksum = _compute_file_checksum(docs, read_corpus_table(spark, sf_dir, "labels"))
    source = f"{sf_dir} with file checksum {checksum}"
    for name, stage in STAGES:
        if f"{name}.json" not in (existing_names := output.names()):
            attempt_dir = (
                f"{name}-{sum(entry.startswith(name) for entry in existing_names)}"
            )
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{attempt_dir}")
            row_count = spark.read.parquet(f"{output_dir}/{attempt_dir}").count()
            output.publish_json(
                f"{name}.json",
                {"input": source, "folder": attempt_dir, "rows": row_count},
            )
        manifest = output.read_json(f"{name}.json")
        if manifest["input"] != source:
            raise ValueError(
                f"{output_dir} holds a run over {manifest['input']}, not {source}"
            )
        docs = spark.read.parquet(f"{output_dir}/{manifest['folder']}")
    return docs


def _compute_file_checksum(*tables: DataFrame) -> int:
    """Compute a checksum of file paths, sizes and modification times without reading any text."""
    fields = "file_path", "file_size", "file_modification_time"
    metadata_dfs = (
        df.select([df.metadataColumn("_metadata")[field] for field in fields])
        for df in tables
    )
    files = reduce(DataFrame.union, metadata_dfs).toDF(*fields).distinct()
    return files.agg(or_zero(F.bit_xor(F.xxhash64(*fields)))).first()[0]


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir).show()
