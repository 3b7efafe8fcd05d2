"""Detection of near-duplicate vector cliques without all-pairs comparison.

By the triangle inequality, two vectors within half the threshold angle of a centroid are near
duplicates. Centroids are estimated per LSH bucket from a fixed-rate sample, so a clique is detected
once it has a few hundred vectors in one bucket, regardless of table size. Centroids are then hashed
like any other vector, and each vector is compared only with centroids that share a bucket with it.

Sampling affects only performance: vectors outside any clique fall back to pairwise comparison.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.numbers import sum_or_zero
from tallyglass.llm import directions, tasks
from tallyglass.operators.skew import Lookup
from tallyglass.sources.tables import stage

# Sample one in SAMPLE_EVERY vectors, keeping at most BUCKET_SAMPLE per bucket. A centroid is the
# mean of at least MIN_SIGHTINGS similar vectors from one bucket's sample.
SAMPLE_EVERY = 32
MIN_SIGHTINGS = 4
BUCKET_SAMPLE = 64

_GROUPS_SCHEMA = "array<struct<clique: long, sightings: long, vector: array<double>>>"
_FIELDS = {
    "clique": pa.int64(),
    "sightings": pa.int64(),
    "vector": pa.list_(pa.float64()),
}


def find_centres(
    vectors: DataFrame, with_buckets: Callable[[DataFrame], DataFrame], threshold: float
) -> Lookup:
    """Return dense-cluster centroids of (id, label, vector) as a staged lookup with its size.

    ``with_buckets`` adds a ``buckets`` array to (label, vector) rows. Each centroid row contains
    ``clique`` (its smallest sampled id), ``sightings`` (its sample count), ``centre`` and its
    bucket ``hashes``. Each task limits the sample from a hot bucket before the shuffle.
    """
    sampled_vectors = with_buckets(
        vectors.filter(F.pmod(F.hash("id"), F.lit(SAMPLE_EVERY)) == 0)
    )
    sample_window = Window.partitionBy("label", "bucket").orderBy(F.xxhash64("id"))
    samples = (
        sampled_vectors.select(
            "id", "label", "vector", F.col("buckets")[0].alias("bucket")
        )
        .withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= BUCKET_SAMPLE)
        .groupBy("label", "bucket")
        .agg(F.sort_array(F.collect_list(F.struct("id", "vector"))).alias("sample"))
        .filter(F.size("sample") >= MIN_SIGHTINGS)
    )
    find_groups = partial(_group_near_duplicates, threshold)
    groups = tasks.with_computed_column(
        samples, "groups", find_groups, F.col("sample"), _GROUPS_SCHEMA
    )
    bucketed = with_buckets(
        groups.select("label", F.inline_outer("groups")).dropna(subset="clique")
    )
    hashes = F.transform("buckets", lambda bucket: F.xxhash64(bucket)).alias("hashes")
    centroids = stage(
        bucketed.select("clique", "sightings", F.col("vector").alias("centre"), hashes)
    )
    row_bytes = 8 * (F.size("centre") + F.size("hashes") + 8)
    return Lookup(
        centroids, ["clique"], centroids.agg(sum_or_zero(row_bytes)).first()[0]
    )


def find_clique_members(
    centroids: Lookup, hashed: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return (id, clique) for vectors near a centroid, given (id, buckets) and (id, vector).

    A cluster that spans several buckets has one centroid per bucket. Its vectors all prefer the
    centroid with the highest sample count, which avoids splitting the cluster.
    """
    centroid_buckets = centroids.table.select(
        "clique", "sightings", F.explode("hashes").alias("hash")
    )
    clique_lookup = Lookup.of(
        centroid_buckets.groupBy("hash").agg(_preferred_clique()), ["hash"]
    )
    vector_buckets = hashed.select("id", F.explode_outer("buckets").alias("bucket"))
    collisions = clique_lookup.join_to(
        vector_buckets.select("id", F.xxhash64("bucket").alias("hash"))
    )
    cliques_by_id = stage(
        collisions.groupBy("id").agg(F.collect_set("clique").alias("cliques"))
    )
    candidates = vectors.join(cliques_by_id, "id").select(
        "id", "vector", F.explode("cliques").alias("clique")
    )
    pairs = (
        centroids.join_to(candidates)
        .drop("hashes")
        .filter(F.size("vector") == F.size("centre"))
    )
    similarity_filter = partial(
        _filter_by_similarity, math.cos(math.acos(threshold) / 2) + 1e-9
    )
    matches = tasks.map_batches(
        pairs, similarity_filter, "id long, clique long, sightings long"
    )
    return stage(matches.groupBy("id").agg(_preferred_clique()))


def _preferred_clique() -> Column:
    return F.max_by("clique", F.struct("sightings", "clique")).alias("clique")


def _group_near_duplicates(threshold: float, samples: pa.ListArray) -> pa.ListArray:
    """Group the near duplicates in each bucket's sample and average each group's unit vectors."""
    groups_per_sample = []
    for sample in samples:
        ids, vectors = sample.values.flatten()
        unit_vectors = directions.to_unit_length(tasks.as_matrix(vectors))
        is_similar = unit_vectors @ unit_vectors.T >= threshold
        groups = []
        while (neighbour_counts := is_similar.sum(axis=1)).max() >= MIN_SIGHTINGS:
            group = np.flatnonzero(is_similar[neighbour_counts.argmax()])
            groups.append(
                (ids[group[0]].as_py(), len(group), unit_vectors[group].mean(axis=0))
            )
            is_similar[:, group] = False
        groups_per_sample.append(groups)
    return pa.array(groups_per_sample, pa.list_(pa.struct(_FIELDS)))


def _filter_by_similarity(min_cosine: float, batches: tasks.Batches) -> tasks.Batches:
    for batch in tasks.sliced(batches, "vector"):
        cosines = np.zeros(len(batch))
        operands = (
            directions.unit_vectors_by_length(batch[name])
            for name in ("vector", "centre")
        )
        for (rows, unit_vectors), (_, centroids) in zip(*operands):
            cosines[rows] = np.einsum("ij,ij->i", unit_vectors, centroids)
        yield batch.select(["id", "clique", "sightings"]).filter(cosines >= min_cosine)
