"""Validation query for all ingested API responses."""

from pyspark.sql import DataFrame, SparkSession

from questframe.jobs.quarantine import quarantine_responses
from questframe.sources.tables import get_output_path


def response_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each ingested response's validation status, and write accepted and rejected responses separately."""
    return quarantine_responses(
        spark, data_dir, get_output_path(spark, output, "responses")
    )
