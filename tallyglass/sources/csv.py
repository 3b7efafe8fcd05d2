"""Read and write CSV files with headers in a lossless dialect.

Null is an empty field and the empty string is ``""``. Quotes are escaped by doubling, and spaces,
backslashes and line breaks inside values are preserved. Because values may span lines, Spark's
built-in reader uses one task per file. The writer therefore caps the rows per file, and large files
are read in parallel by byte range.
"""

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallyglass.functions.columns import named, parse_or_fail
from tallyglass.sources.csv_ranges import has_large_file, read_records
from tallyglass.sources.files import Folder

ROWS_PER_FILE = 1_000_000

DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def write_csv(rows: DataFrame, output_dir: str, name: str) -> str:
    """Write ``rows`` as CSV to the directory ``output_dir/name`` and return that path.

    Previous output is overwritten. Unrelated data at the path is left intact and raises an error.
    """
    path = f"{output_dir}/{name}"
    writer = rows.write.mode("overwrite").options(
        **DIALECT,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_FILE,
    )
    with Folder(rows.sparkSession, path).as_output():
        writer.csv(path)
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    line_separator: str | None = None,
    multi_line: bool = True,
    split: bool | None = None,
) -> DataFrame:
    """Read CSV files with an explicit ``schema``, or with types inferred from all values.

    Reading fails on a header mismatch, a row with the wrong number of fields or a value that cannot
    be parsed as its type. The line separator is auto-detected by default; set ``line_separator``
    for files with CRLF line endings that must also preserve CRLF inside values. If no value spans
    lines, disable ``multi_line`` so that Spark can split large files natively in a single pass.

    ``split`` delegates to :func:`read_split_csv`, which always preserves CRLF and rejects unclosed
    quotes. By default it is enabled when a file is too large for one task.
    """
    if split is None:
        ends_in_lf = (line_separator or "\n").endswith("\n")
        split = multi_line and ends_in_lf and has_large_file(spark, path)
    if split:
        return read_split_csv(spark, path, schema)
    # Spark only preserves "" as an empty string if nullValue is a sentinel that never occurs.
    reader = spark.read.options(
        **DIALECT, enforceSchema=False, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    read_raw = partial(reader.csv, path, lineSep=line_separator, multiLine=multi_line)
    if schema is None:
        raw_df = read_raw()
    else:
        fields = [
            StructField(name, StringType()) for name in StructType.fromDDL(schema).names
        ]
        raw_df = read_raw(schema=StructType(fields))
    return raw_df.select(_parse_columns(raw_df, schema))


def read_split_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    numbered: bool = False,
    range_bytes: int | None = None,
) -> DataFrame:
    """Read CSV like :func:`read_csv`, but split files across tasks even if values span lines.

    Records end in LF or CRLF, and blank lines between them are skipped. Unescaped quotes, as in
    ``12" cut`` or ``"Hi" she said``, are part of the value, matching Spark's built-in reader. The
    files are scanned eagerly and must not change until the rows have been consumed.

    ``numbered`` prepends two columns. ``record_no`` is a contiguous 0-based index across all files,
    in file name order. ``line_no`` is the 1-based line on which the record starts within its file,
    counting every LF as a line break. ``range_bytes`` does not affect the result.
    """
    if schema is None:
        column_names = spark.read.options(**DIALECT).csv(path, multiLine=True).columns
    else:
        column_names = StructType.fromDDL(schema).names
    records_df = read_records(spark, path, column_names, range_bytes)
    position_cols = ["record_no", "line_no"] if numbered else []
    typed_cols = _parse_columns(records_df.select("fields.*"), schema)
    return records_df.select(*position_cols, "fields.*").select(
        *position_cols, *typed_cols
    )


def _parse_columns(raw_df: DataFrame, schema: str | None) -> list[Column]:
    if schema is None:
        return [
            parse_or_fail(name, data_type)
            for name, data_type in _infer_types(raw_df).items()
        ]
    return [
        parse_or_fail(field.name, field.dataType)
        for field in StructType.fromDDL(schema)
    ]


def _infer_types(raw_df: DataFrame) -> dict[str, DataType]:
    """Infer the narrowest type that fits each column's values, using string for empty columns."""

    def get_type_rank(value: Column) -> Column:
        is_integer = value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull()
        return (
            F.when(is_integer, 0)
            .when(value.rlike(NUMBER_PATTERN), 1)
            .when(value != "", 2)
        )

    max_ranks = raw_df.agg(
        *(F.max(get_type_rank(named(name))) for name in raw_df.columns)
    ).first()
    types_by_rank = {0: LongType(), 1: DoubleType()}
    return {
        name: types_by_rank.get(rank, StringType())
        for name, rank in zip(raw_df.columns, max_ranks)
    }
