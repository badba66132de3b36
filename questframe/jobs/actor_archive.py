"""Incrementally archive the latest players and enemies of each raid report, with schema evolution."""

import json
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    create_map,
    explode,
    inline_outer,
    isnotnull,
    lit,
    map_filter,
    map_keys,
    struct,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from questframe.concurrency import run_concurrently
from questframe.functions.columns import column, reserve_unique_name
from questframe.operators.combining import union_by_name
from questframe.operators.json_parsing import with_parsed_json
from questframe.operators.ordering import latest_per_key
from questframe.payloads.responses import FETCH_ORDER, STATUS_OK, classify_responses
from questframe.scratch import ScratchSpace, checkpoint
from questframe.sources import files
from questframe.sources.csv_folder import MAX_COLUMNS
from questframe.sources.keyed_folder import CSV, UpsertTable, load_hash_buckets
from questframe.sources.tables import SCHEMAS, read_raw_table

BUCKET_BYTES = 4 << 20
# Maps each dataset to the response array that contains its records.
DATASETS = {"players": "friendlies", "enemies": "enemies"}

_RECORD_SCHEMA = "report_id string, fetched_micros bigint, response_id bigint, pos int"
_VERSION_COLUMNS = ("fetched_micros", "response_id")


def archive_raid_actors(
    spark: SparkSession, responses: str, output: str, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Upsert raw raid responses into the archive at ``output``, and return deduplicated response counts by status."""
    return ActorArchive(spark, output, bucket_bytes).add(
        read_raw_table(spark, responses, "raid_responses")
    )


class ActorArchive:
    """The ``players`` and ``enemies`` CSV tables, with one column per JSON field, and a ``quarantine`` table.

    Reports are hash-partitioned into buckets that split as the archive grows, so replacing one report rewrites about
    ``bucket_bytes`` regardless of archive size. New fields are appended as columns, which are absent from older files.
    """

    def __init__(
        self, spark: SparkSession, path: str, bucket_bytes: int = BUCKET_BYTES
    ) -> None:
        self._spark = spark
        self._path = path
        self._bucket_bytes = bucket_bytes

    def add(self, responses: DataFrame) -> DataFrame:
        """Upsert a batch of raw responses, and return the deduplicated response counts by ``status``.

        A report's latest valid ``fights`` response replaces all of its stored records, regardless of arrival order.
        The archive is therefore unaffected by duplicates, batch boundaries, batch order and reruns.
        """
        with ScratchSpace(self._spark) as scratch:
            deduplicated = scratch.store(_deduplicate_responses(responses), "responses")
            records = scratch.store(
                _explode_records(deduplicated.filter(col("status") == STATUS_OK)),
                "records",
            )
            field_names = records.select(
                "dataset", explode(map_keys("members"))
            ).distinct()
            field_rows = field_names.take(len(DATASETS) * MAX_COLUMNS + 1)

            def upsert_dataset(dataset: str) -> None:
                columns = self._extend_columns(
                    dataset,
                    sorted(field for name, field in field_rows if name == dataset),
                )
                values = [
                    col("members")[field].alias(name) for field, name in columns.items()
                ]
                rows = records.filter(col("dataset") == dataset).select(
                    "report_id", *_VERSION_COLUMNS, "pos", *values
                )
                self._folder(dataset).upsert(rows, _VERSION_COLUMNS)

            rejected = deduplicated.filter(col("status") != STATUS_OK)
            upserts = [partial(upsert_dataset, dataset) for dataset in DATASETS]
            run_concurrently(
                self._spark, lambda: self._quarantine().upsert(rejected), *upserts
            )
            return checkpoint(
                deduplicated.groupBy("status").agg(count("*").alias("responses"))
            )

    def read(self, dataset: str, report_id: str | None = None) -> DataFrame:
        """Read a dataset with one string column per field. With ``report_id``, look up that report in its bucket."""
        table = self._folder(dataset)
        return (
            table.read() if report_id is None else table.lookup(report_id=report_id)
        ).dropna(subset="pos")

    def member_values(self) -> DataFrame:
        """Unpivot to one row per record and field, using original field names and skipping null or empty values."""

        def unpivot(dataset: str) -> DataFrame:
            map_args = [
                arg
                for field, name in self.columns(dataset).items()
                for arg in (lit(field), column(name))
            ]
            values = explode(create_map(*map_args).cast("map<string, string>")).alias(
                "member", "member_value"
            )
            return self.read(dataset).select(
                "report_id", lit(dataset).alias("dataset"), "pos", "response_id", values
            )

        non_empty = union_by_name(map(unpivot, DATASETS)).filter(
            col("member_value") != ""
        )
        return non_empty.select(
            "report_id", "dataset", "pos", "member", "response_id", "member_value"
        )

    def quarantined(self) -> DataFrame:
        """Return all invalid ``fights`` responses received so far, deduplicated and with their ``status``."""
        return self._quarantine().read()

    def columns(self, dataset: str) -> dict[str, str]:
        """Map each field to its column, in file order. Case-insensitive name collisions get trailing underscores."""
        return json.loads(
            files.read_text_file(self._spark, f"{self._path}/{dataset}/_columns.json")
            or "{}"
        )

    def _extend_columns(self, dataset: str, fields: Iterable[str]) -> dict[str, str]:
        columns = self.columns(dataset)
        used_names = {
            name.lower()
            for name in (*StructType.fromDDL(_RECORD_SCHEMA).names, *columns.values())
        }
        used_names.add(self._folder(dataset).partitioning.name)
        # Leading underscores are reserved for the table's internal columns.
        columns |= {
            field: reserve_unique_name(field.lstrip("_"), used_names)
            for field in fields
            if field not in columns
        }
        if len(columns) > MAX_COLUMNS:
            raise ValueError(
                f"The {dataset} have more than {MAX_COLUMNS} members, too many for columns."
            )
        files.write_text_file(
            self._spark,
            f"{self._path}/{dataset}/_columns.json",
            json.dumps(columns, indent=2),
        )
        return columns

    def _folder(self, dataset: str) -> UpsertTable:
        path = f"{self._path}/{dataset}"
        schema = StructType.fromDDL(_RECORD_SCHEMA)
        for name in self.columns(dataset).values():
            schema.add(name, "string")
        buckets = load_hash_buckets(
            self._spark, path, "report_id", 1, self._bucket_bytes
        )
        return UpsertTable(self._spark, path, schema, ["report_id"], buckets, CSV)

    def _quarantine(self) -> UpsertTable:
        path = f"{self._path}/quarantine"
        schema = StructType.fromDDL(f"{SCHEMAS['raid_responses']}, status string")
        buckets = load_hash_buckets(
            self._spark, path, "response_id", 1, self._bucket_bytes
        )
        return UpsertTable(self._spark, path, schema, ["response_id"], buckets)


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Add ``status`` to ``fights`` responses, keeping the latest valid one per report and each invalid one once."""
    is_complete = (
        isnotnull("report_id")
        & isnotnull("body.friendlies")
        & isnotnull("body.enemies")
    )
    fights = responses.filter(col("endpoint") == "fights")
    classified = classify_responses(
        fights, _build_body_schema("struct<>"), is_complete
    ).drop("body")
    keyed = classified.withColumn(
        "_reject", when(col("status") != STATUS_OK, col("response_id"))
    )
    return latest_per_key(keyed, ["report_id", "_reject"], FETCH_ORDER).drop("_reject")


def _explode_records(valid_responses: DataFrame) -> DataFrame:
    """Explode both actor arrays to one row per JSON object, with its fields as a string map in ``members``.

    An array with no objects yields a tombstone row with a null ``pos``, which prevents a late-arriving older response
    from being stored.
    """

    def to_record(element: Column, pos: Column) -> Column:
        fields = map_filter(
            element.try_cast("map<string, string>"), lambda name, _: name != "fights"
        )
        return when(
            fields.isNotNull(), struct(pos.alias("pos"), fields.alias("members"))
        )

    arrays = create_map(
        *[
            arg
            for name, field in DATASETS.items()
            for arg in (lit(name), col("body")[field])
        ]
    )
    parsed = with_parsed_json(
        valid_responses, col("payload"), _build_body_schema("variant")
    )
    versioned = parsed.withColumn(
        "fetched_micros", unix_micros(col("fetched_at").cast("timestamp"))
    )
    exploded = versioned.select(
        "report_id", *_VERSION_COLUMNS, explode(arrays).alias("dataset", "elements")
    )
    records = inline_outer(array_compact(transform("elements", to_record)))
    return exploded.select("report_id", *_VERSION_COLUMNS, "dataset", records)


def _build_body_schema(element_type: str) -> str:
    return f"struct<{', '.join(f'{name}: array<{element_type}>' for name in DATASETS.values())}>"
