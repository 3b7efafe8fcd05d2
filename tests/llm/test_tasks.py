"""The password in this module is fake test data."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyglass.llm import byte_bpe, packing, secret_scan, simhash, tasks
from tallyglass.llm.html_extraction import Extractor
from tallyglass.llm.settings import TOKENIZER
from tallyglass.llm.toxicity import ToxicityModel
from tests.comparison import assert_rows
from tests.frames import make_df

OPERATORS = {
    "find": secret_scan.find_secrets,
    "redact": secret_scan.redact_secrets,
    "score": ToxicityModel(("é",), (1.0,), 0.0).score,
    "encode": lambda docs: byte_bpe.decode(byte_bpe.encode(docs)),
    "cut": lambda docs: packing.split_documents(docs, TOKENIZER, 0),
    "extract": lambda docs: Extractor().extract(docs.toDF("doc_id", "html")),
    "fingerprint": simhash.near_duplicates,
}


def test_slices_cover_all_values_in_bounded_chunks(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_SIZE", 4)
    texts = pa.array(["ab", None, "cdefghijk", "", "l", "m"])
    assert tasks.slices(texts) == [slice(0, 3), slice(3, 5), slice(5, 6)]


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_independent_of_batch_slicing(spark, monkeypatch, name):
    monkeypatch.setattr(tasks, "use_all_cores", lambda df: df.coalesce(1))
    rows = [(1, "é password=hunter22"), (2, "nothing here"), (3, "é é token: 1234567")]
    baseline, with_padding = (
        OPERATORS[name](
            make_df(spark, "doc_id long, text string", padding_rows + rows)
        ).collect()
        for padding_rows in ([], [(0, "übermäßig " * (tasks.SLICE_SIZE // 12))])
    )
    assert sorted(with_padding)[-3:] == sorted(baseline)


def test_invalid_utf8_is_replaced(spark):
    invalid_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    decoded_df = byte_bpe.decode(byte_bpe.encode(invalid_df)).select("decoded")
    assert_rows(decoded_df, [("a\N{REPLACEMENT CHARACTER}b".encode(),)])
