"""Extract the fights, players, enemies and events of every listed raid report to CSV.

Writing one file per report and dataset would produce billions of small files. Instead, each dataset is a single
directory, hash-partitioned by report id, so looking up a report reads only one partition. Each run upserts the reports
it has responses for and leaves the others unchanged.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from questframe.concurrency import run_concurrently
from questframe.operators.combining import Lookup, union_by_name
from questframe.operators.ordering import latest_per_key
from questframe.operators.reshaping import create_empty_table
from questframe.payloads import raids
from questframe.payloads.responses import FETCH_ORDER, STATUS_OK
from questframe.scratch import ScratchSpace, checkpoint
from questframe.sources import files
from questframe.sources.csv_files import nested_as_json
from questframe.sources.keyed_folder import CSV, UpsertTable, load_hash_buckets
from questframe.sources.tables import SCHEMAS, write_output, read_raw_table

INPUT_BYTES_PER_BUCKET = 1 << 30
MIN_BUCKETS = 8


class DatasetSpec(NamedTuple):
    """An output dataset's source endpoint, its array field in the payload, and the columns to extract per element."""

    endpoint: str
    member: str
    columns: Callable[[Column], list[Column]]


ENDPOINT_KEYS = {"fights": ["report_id"], "events": ["report_id", "event_kind"]}
DATASETS = {
    "fights": DatasetSpec("fights", "fights", raids.fight_columns),
    "players": DatasetSpec("fights", "friendlies", raids.friendly_columns),
    "enemies": DatasetSpec("fights", "enemies", raids.enemy_columns),
    "events": DatasetSpec("events", "events", raids.event_columns),
}


def extract_raid_logs(
    spark: SparkSession, responses: str, output: str, buckets: int | None = None
) -> DataFrame:
    """Upsert the latest data for each listed report, and return the row counts per report and dataset.

    ``responses`` is the path to the raw raid responses. ``output`` receives one directory per dataset, the ``reports``
    table and this run's ``quarantine``. A record with data that does not fit the declared schema is also preserved in
    full in ``as_received``. A new dataset starts with ``buckets`` partitions (derived from the input size by default)
    and gains more as it grows.
    """
    buckets = buckets or max(
        MIN_BUCKETS,
        math.ceil(files.size_in_bytes(spark, responses) / INPUT_BYTES_PER_BUCKET),
    )
    with ScratchSpace(spark) as scratch:
        raw_responses = read_raw_table(spark, responses, "raid_responses")
        latest_responses = scratch.store(
            _get_latest_responses(raw_responses), "shelves", ["shelf"]
        )

        def read_partition(name: str) -> DataFrame:
            return latest_responses.filter(col("shelf") == name).drop("shelf")

        reports = scratch.store(
            raids.guild_reports(read_partition("reports")), "reports"
        )
        report_lookup = Lookup(reports.select("report_id").distinct(), ["report_id"])

        def write_endpoint(endpoint: str) -> DataFrame:
            dataset_names = [
                name
                for name, dataset in DATASETS.items()
                if dataset.endpoint == endpoint
            ]
            tables = {
                name: open_dataset_table(spark, output, name, buckets)
                for name in dataset_names
            }
            return _write_datasets(
                report_lookup.join(read_partition(endpoint), spread_by=["response_id"]),
                tables,
                scratch,
            )

        _, _, *row_counts = run_concurrently(
            spark,
            lambda: open_reports_table(spark, output, buckets).upsert(reports),
            lambda: write_output(read_partition("rejected"), output, "quarantine"),
            *[partial(write_endpoint, endpoint) for endpoint in ENDPOINT_KEYS],
        )
        return checkpoint(union_by_name(row_counts))


def open_reports_table(
    spark: SparkSession, output: str, buckets: int = MIN_BUCKETS
) -> UpsertTable:
    """Open the table of reports from all runs, which holds each report as of the latest run that listed it."""
    path = f"{output}/reports"
    schema = raids.guild_reports(
        create_empty_table(spark, SCHEMAS["raid_responses"])
    ).schema
    return UpsertTable(
        spark,
        path,
        schema,
        ["report_id"],
        load_hash_buckets(spark, path, "report_id", buckets),
        CSV,
    )


def open_dataset_table(
    spark: SparkSession, output: str, name: str, buckets: int = MIN_BUCKETS
) -> UpsertTable:
    """Open a dataset's table. Use ``read()`` for a full scan or ``lookup(report_id=...)`` for a single report."""
    dataset, path = DATASETS[name], f"{output}/{name}"
    keys = ENDPOINT_KEYS[dataset.endpoint]
    empty_df = _parse_lists(
        create_empty_table(spark, SCHEMAS["raid_responses"]), [dataset]
    )
    partitioning = load_hash_buckets(spark, path, "report_id", buckets)
    return UpsertTable(
        spark, path, _rows(empty_df, dataset).schema, keys, partitioning, CSV
    )


def _get_latest_responses(raw_responses: DataFrame) -> DataFrame:
    """Validate and deduplicate responses in one shuffle, setting ``shelf`` to their endpoint or ``'rejected'``.

    Valid fight and event responses are reduced to the latest per report and event kind. Report listings and rejected
    responses are deduplicated by response id.
    """
    endpoint = col("endpoint")
    category = col("shelf")
    has_keys = col("report_id").isNotNull() & (
        (endpoint == "fights") | col("event_kind").isNotNull()
    )
    is_relevant = (endpoint == "reports") | (endpoint.isin(*ENDPOINT_KEYS) & has_keys)
    classified = (
        raids.classify(raw_responses)
        .drop("body")
        .withColumn(
            "shelf",
            when(col("status") != STATUS_OK, "rejected").when(is_relevant, endpoint),
        )
    )
    dedup_keys = {
        "_kind": when(category == "events", col("event_kind")),
        "_response": when(~category.isin(*ENDPOINT_KEYS), col("response_id")),
    }
    keyed = classified.filter(category.isNotNull()).withColumns(dedup_keys)
    latest = latest_per_key(keyed, ["shelf", "report_id", *dedup_keys], FETCH_ORDER)
    return latest.select(*classified.columns)


def _parse_lists(responses: DataFrame, datasets: Sequence[DatasetSpec]) -> DataFrame:
    """Parse the typed arrays for the given datasets, which must share an endpoint."""
    array_fields = [dataset.member for dataset in datasets]
    return raids.parse_lists(
        responses, array_fields, ENDPOINT_KEYS[datasets[0].endpoint]
    )


def _rows(parsed: DataFrame, dataset: DatasetSpec) -> DataFrame:
    """Explode the dataset's array into one row per element. An empty array yields one row with a null ``pos``."""
    keys = ENDPOINT_KEYS[dataset.endpoint]
    columns = [*dataset.columns(col("element")), "as_received"]
    return nested_as_json(
        raids.elements_of(parsed, dataset.member, keys).select(*keys, "pos", *columns)
    )


def _write_datasets(
    latest_responses: DataFrame,
    tables: Mapping[str, UpsertTable],
    scratch: ScratchSpace,
) -> DataFrame:
    """Upsert the datasets from one endpoint's latest responses, then read them back and return their row counts."""
    parsed, is_shared = (
        _parse_lists(latest_responses, [DATASETS[name] for name in tables]),
        len(tables) > 1,
    )
    if is_shared:
        parsed = scratch.store(parsed, "lists")

    def upsert_dataset(name: str, table: UpsertTable) -> DataFrame:
        rows = _rows(parsed, DATASETS[name])
        # Materialize the new rows, because merging into existing data reads them twice.
        if table.has_partitions() and not is_shared:
            rows = scratch.store(rows, name)
        table.upsert(rows, deletion=col("pos").isNull())
        row_counts = table.read().groupBy(*table.keys).count()
        return latest_responses.join(row_counts, list(table.keys), "left").select(
            "report_id",
            concat_ws("_", lit(name), *table.keys[1:]).alias("dataset"),
            coalesce("count", lit(0)).alias("row_count"),
        )

    return union_by_name(
        run_concurrently(
            latest_responses.sparkSession,
            *[partial(upsert_dataset, *item) for item in tables.items()],
        )
    )
