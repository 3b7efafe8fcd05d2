"""A persistent table holding the latest case report for each location and date."""

from pyspark.sql import DataFrame, SparkSession

from tallyglass.plans.epidemic.cases import current_reports, with_integer_counts
from tallyglass.sources.batches import Batch, iter_quarterly_batches
from tallyglass.sources.merged import LayeredTable

CURRENT_REPORTS_SCHEMA = """
    location string, date date, report_id bigint, continent string, population bigint,
    total_cases bigint, new_cases bigint, total_deaths bigint, new_deaths bigint,
    reported_at timestamp_ntz"""


def current_reports_table(spark: SparkSession, output_dir: str) -> LayeredTable:
    """Return the current reports table in ``output_dir``, which is empty until the first merge."""
    path = f"{output_dir}/current_reports"
    return LayeredTable(
        spark, path, CURRENT_REPORTS_SCHEMA, current_reports, order="date"
    )


def merge_reports(table: LayeredTable, batch: Batch, cases: DataFrame) -> None:
    """Merge one batch, writing only that batch's reports. Older reports never replace newer ones."""
    table.add(batch, with_integer_counts(cases))


def upsert_reports(cases: DataFrame, output_dir: str) -> DataFrame:
    """Upsert reports in quarterly batches by ``reported_at``, and return the table.

    ``cases`` may be a full or incremental load. Quarters unchanged since their last merge are skipped.
    """
    table = current_reports_table(cases.sparkSession, output_dir)
    for batch, batch_df in iter_quarterly_batches(cases, "reported_at"):
        if not table.has(batch):
            merge_reports(table, batch, batch_df)
    return table.read()
