"""Parallel reader for large CSV files with multiline quoted values.

A task that starts mid-file cannot tell whether it is inside quotes, and a quoted value may look
like valid records. The first pass therefore scans each byte range under both assumptions. The
driver then walks the scan summaries, using one small row per range, to resolve each range's actual
quote state and its first record and line numbers. The second pass parses the ranges in parallel.

Only the few records that cross a range boundary are shuffled, as fragments saved by the first pass.
Lines come from Spark's text reader, so any file system that Spark supports can be used.
"""

import uuid
from collections.abc import Sequence
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyglass.functions.numbers import sum_or_zero
from tallyglass.session import clone_session
from tallyglass.sources import csv_tasks
from tallyglass.sources.csv_tasks import RangeStart
from tallyglass.sources.tables import stage

cloudpickle.register_pickle_by_value(csv_tasks)

# Target one range per core, within these size limits.
MIN_RANGE_BYTES, MAX_RANGE_BYTES = 2**16, 2**27

# Size limit for boundary fragments. If a longer one is needed, the scan reruns with a higher limit.
EDGE_BYTES, EDGE_GROWTH = 2**18, 32


def has_large_file(spark: SparkSession, path: str) -> bool:
    """Return whether any file at ``path`` is larger than ``MAX_RANGE_BYTES``."""
    file_sizes_df = spark.read.format("binaryFile").load(path).select("length")
    return file_sizes_df.where(F.col("length") > MAX_RANGE_BYTES).count() > 0


def read_records(
    spark: SparkSession, path: str, names: Sequence[str], range_bytes: int | None = None
) -> DataFrame:
    """Read records as ``record_no``, ``line_no`` and ``fields``, a string struct of ``names``."""
    lines_df = _read_lines_by_range(
        spark, path, range_bytes or _compute_range_bytes(spark, path)
    )
    edge_bytes, range_starts = EDGE_BYTES, None
    while range_starts is None:
        scan_range = partial(csv_tasks.survey_range, edge_bytes)
        scans_df = stage(
            lines_df.mapInArrow(scan_range, from_arrow_schema(csv_tasks.SURVEY_SCHEMA))
        )
        range_starts, edge_bytes = (
            _resolve_range_starts(scans_df),
            edge_bytes * EDGE_GROWTH,
        )

    schema = "record_no long, line_no long" + "".join(
        f", _{i} binary" for i in range(len(names))
    )
    records_df = lines_df.mapInArrow(
        partial(csv_tasks.read_range, names, range_starts), schema
    )
    if any(range_start.starts_inside for range_start in range_starts.values()):
        parse = partial(csv_tasks.read_stitched, names)
        records_df = records_df.union(
            _reassemble_split_records(scans_df, range_starts).mapInArrow(parse, schema)
        )
    string_cols = (
        F.make_valid_utf8(F.col(f"_{i}").cast("string")).alias(c)
        for i, c in enumerate(names)
    )
    return records_df.select(
        "record_no", "line_no", F.struct(*string_cols).alias("fields")
    )


def _compute_range_bytes(spark: SparkSession, path: str) -> int:
    (total_bytes,) = (
        spark.read.format("binaryFile").load(path).agg(sum_or_zero("length")).first()
    )
    bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism + 1
    return min(max(bytes_per_core, MIN_RANGE_BYTES), MAX_RANGE_BYTES)


def _read_lines_by_range(spark: SparkSession, path: str, range_bytes: int) -> DataFrame:
    """Read lines with one byte range per task, setting ``origin`` on each range's first line.

    By default Spark sizes input splits from the available cores, which may change between passes.
    A file scan uses the config of the session that created it, so a cloned session is used to pin
    the split size.
    """
    size_conf = {"maxPartitionBytes": range_bytes, "openCostInBytes": range_bytes}
    split_conf = {
        **size_conf,
        "maxPartitionNum": 2**31 - 1,
        "ignoreCorruptFiles": False,
    }
    scan_session = clone_session(
        spark, {f"spark.sql.files.{key}": value for key, value in split_conf.items()}
    )
    metadata = F.col("_metadata")
    origin = F.struct(
        metadata.file_path.alias("file"), metadata.file_block_start.alias("start")
    )
    is_first_line = F.monotonically_increasing_id() % 2**33 == 0
    columns = F.col("value").cast("binary").alias("line"), F.when(
        is_first_line, origin
    ).alias("origin")

    view_name = f"lines_{uuid.uuid4().hex}"
    scan_session.read.text(path, lineSep="\n").select(*columns).createGlobalTempView(
        view_name
    )
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _resolve_range_starts(
    scans_df: DataFrame,
) -> dict[tuple[str, int], RangeStart] | None:
    """Resolve each range's start state in order. Return None if a required fragment is missing."""
    has_edges = F.col("head").isNotNull() & F.col("tail").isNotNull()
    scans = scans_df.withColumn("has_edges", has_edges).drop("head", "tail").collect()
    range_starts, record_no = {}, 0
    for file, file_scans in groupby(sorted(scans), lambda scan: scan.file):
        header_no = record_no = record_no - 1
        in_quotes, line_no = False, 1
        for start, candidates in groupby(file_scans, lambda scan: scan.start):
            matching_scan = next(
                scan for scan in candidates if scan.starts_inside == in_quotes
            )
            if not matching_scan.has_edges:
                return None
            range_starts[file, start] = RangeStart(
                in_quotes, header_no, record_no, line_no, matching_scan.lines
            )
            in_quotes = matching_scan.ends_inside
            record_no = record_no + matching_scan.records
            line_no = line_no + matching_scan.lines
        if in_quotes:
            raise ValueError(f"Malformed CSV: {file} has a quote that is never closed")
        record_no = max(record_no, header_no + 1)
    return range_starts


def _reassemble_split_records(
    scans_df: DataFrame, range_starts: dict[tuple[str, int], RangeStart]
) -> DataFrame:
    """Rebuild the ``text`` of records that span ranges, along with their record and line numbers."""
    rows = [
        {"file": file, "start": start, **state._asdict()}
        for (file, start), state in range_starts.items()
    ]
    range_starts_df = scans_df.sparkSession.createDataFrame(pa.Table.from_pylist(rows))
    fragments_expr = """stack(2, head, record_no, NULL, tail, record_no + records, line_no + tail_line)
        AS (text, record_no, line_no)"""
    sorted_fragments = F.sort_array(F.collect_list(F.struct("start", "text")))["text"]
    text = F.array_join(sorted_fragments.cast("array<string>"), "").cast("binary")
    return (
        scans_df.join(range_starts_df, ["file", "start", "starts_inside"])
        .selectExpr("file", "start", "header_no", fragments_expr)
        .where(F.length("text") > 0)
        .groupBy("file", "header_no", "record_no")
        .agg(text.alias("text"), F.min("line_no").alias("line_no"))
    )
