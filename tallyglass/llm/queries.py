"""Queries that run each corpus operator on its full input table with production settings.

Large operator outputs are summarised by a digest, so that two runs or two versions of a corpus can
be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.functions.columns import array_literal
from tallyglass.llm import (
    byte_bpe,
    embedding_dedup,
    packing,
    settings,
    simhash,
    top_k,
    toxicity,
)
from tallyglass.llm.collocations import mine_collocations
from tallyglass.llm.html_extraction import Extractor
from tallyglass.llm.quality_rules import QualityRules
from tallyglass.llm.secret_scan import PATTERNS, format_spans, find_secrets
from tallyglass.llm.settings import read_corpus_table
from tallyglass.llm.text_signals import COUNT_COLUMNS, with_text_signals
from tallyglass.llm.token_store import TokenStore
from tallyglass.llm.url_filter import classify_urls
from tallyglass.llm.vectors import quantise_embeddings
from tallyglass.llm.whitening import Whitening, deduplicate_vectors
from tallyglass.session import generate_output_path
from tallyglass.sources.tables import inline_table, stage


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links to near-duplicates with the same label, and its cluster."""
    return embedding_dedup.near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate cluster."""
    clusters = simhash.near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out third of labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = toxicity.fit(docs, settings.training_labels(spark, data_dir)).score(docs)
    return scored.select(
        "doc_id", toxicity.is_held_out().alias("held_out"), "score", "predicted"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = Extractor.fit(pages).extract(pages)
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store on shared storage, then read back and summarise each."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = generate_output_path(spark, "tokens")
    stored = TokenStore.write(
        docs, path, settings.TOKENIZER, settings.STORE_END_ID
    ).documents()
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    rules = inline_table(
        spark, settings.URL_RULES, "verdict string, host string, path string"
    )
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top five inner-product neighbours of every fiftieth vector."""
    vectors = top_k.quantise(read_corpus_table(spark, data_dir, "embeddings"))
    query_vectors = vectors.filter(F.col("vec_id") % settings.QUERY_EVERY == 0)
    return top_k.search(top_k.build_index(vectors), query_vectors, settings.NEIGHBOURS)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded bytes."""
    decoded = byte_bpe.decode(
        byte_bpe.encode(read_corpus_table(spark, data_dir, "documents"))
    )
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.split_documents(docs, settings.TOKENIZER, settings.PACKING_END_ID)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 two- or three-word collocations for each language."""
    return mine_collocations(read_corpus_table(spark, data_dir, "documents"))


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first four whitened components of each vector, with fit diagnostics.

    At about ten million vectors or more, ``deviation`` overflows 64 bits. It is then null, and the
    value is only available in ``exact_deviation``.
    """
    vectors = stage(
        quantise_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    )
    distinct_vectors = deduplicate_vectors(vectors)
    model = Whitening.fit(distinct_vectors, settings.WHITENED_COMPONENTS)
    transformed = model.centre.with_deviations(model.transform(vectors))
    return transformed.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.centre.count).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("col").alias("whitened"),
        array_literal(model.explained(), "double")[F.col("pos")].alias("explained"),
        F.lit(model.identity_error(distinct_vectors)).alias("identity_error"),
        F.col("deviation").alias("exact_deviation"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signal counts and whether it passes its language's quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    signals = stage(with_text_signals(docs).drop("text"))
    rules = QualityRules.calibrate(
        signals, read_corpus_table(spark, data_dir, "labels")
    )
    return rules.judge(signals).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )
