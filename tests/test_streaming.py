import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from questframe.sources.keyed_folder import UpsertTable, load_hash_buckets
from questframe.streaming.current_table import StreamingUpsertTable
from questframe.streaming.events import maintain_report_events
from questframe.streaming.prices import maintain_monthly_prices
from questframe.streaming.profiles import ingest_profiles, upsert_profiles
from tests.helpers import (
    NAN,
    START_TIME,
    create_df_from_columns,
    create_raw_df,
    response,
    collect_tuples,
)
from tests.payload_samples import events, profile


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that writes one input file per batch of records and runs a streaming job.

    The job resumes from its checkpoint and runs until all available files are processed.
    """

    def write_and_run(job, table_name, *batches):
        for records in batches:
            create_raw_df(spark, table_name, records).coalesce(1).write.mode(
                "append"
            ).parquet(f"{tmp_path}/inbox")
        return job(spark, f"{tmp_path}/inbox", f"{tmp_path}/out", files_per_batch=1)

    return write_and_run


def test_ingest_deduplicates_profiles_across_restarts(spark, arrive, tmp_path):
    def ingest_and_get_levels(*batches):
        return collect_tuples(
            arrive(ingest_profiles, "profile_responses", *batches).select("level")
        )

    assert ingest_and_get_levels([response(1, None, 404)]) == []
    assert ingest_and_get_levels(
        [response(2, profile())] * 2, [response(3, profile(level=61))]
    ) == [(60,), (61,)]
    future_and_late_responses = [
        response(4, profile(), hour=9000),
        response(5, profile(level=1), hour=-9000),
    ]
    assert ingest_and_get_levels(future_and_late_responses) == [(1,), (60,), (61,)]
    assert ingest_and_get_levels() == [(1,), (60,), (61,)]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert collect_tuples(quarantine_df.select("response_id", "status")) == [
        (1, "http_error")
    ]


def test_job_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            upsert_profiles, spark, f"{tmp_path}/inbox", f"{tmp_path}/out", "1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            create_raw_df(
                spark, "profile_responses", [response(1, profile())]
            ).write.parquet(f"{tmp_path}/inbox", "append")
            while not sum(progress.numInputRows for progress in query.recentProgress):
                query.processAllAvailable()
        finally:
            query.stop()
        assert collect_tuples(future.result().select("response_id")) == [(1,)]


def test_upsert_ignores_late_and_failed_responses(spark, arrive, tmp_path):
    def run_upsert(*batches):
        return collect_tuples(
            arrive(upsert_profiles, "profile_responses", *batches).select(
                "id", "response_id"
            )
        )

    assert run_upsert(
        [response(5, profile(1), hour=5), response(4, profile(1), hour=5)]
    ) == [(1, 5)]
    assert run_upsert(
        [response(6, profile(1), hour=1), response(7, profile(1), 500, hour=9)]
    ) == [(1, 5)]
    assert run_upsert([response(8, profile(1), hour=5)], [response(9, profile(2))]) == [
        (1, 8),
        (2, 9),
    ]
    stored_df = spark.read.parquet(f"{tmp_path}/out/current_profiles")
    assert collect_tuples(stored_df.select("id", "response_id")) == [(1, 8), (2, 9)]


def test_micro_batches_do_not_rewrite_base_files_until_compaction(spark, tmp_path):
    def create_df(*rows):
        return create_df_from_columns(
            spark, **dict(zip(["key", "version"], zip(*rows)))
        )

    base_table = UpsertTable(
        spark,
        str(tmp_path),
        create_df((1, 1)).schema,
        ["key"],
        load_hash_buckets(spark, str(tmp_path), "key"),
    )
    streaming_table = StreamingUpsertTable(base_table, ["version"])
    streaming_table.record(create_df((1, 5), (2, 5)), batch=0)
    streaming_table.compact()
    base_files = set(tmp_path.glob("bucket*/*"))
    for batch_id, row in [
        (1, (1, 7)),
        (1, (1, 7)),
        (2, (1, 7)),
        (3, (1, 6)),
        (4, (2, 4)),
    ]:
        streaming_table.record(create_df(row), batch_id)
    assert set(tmp_path.glob("bucket*/*")) == base_files
    streaming_table.compact()
    assert collect_tuples(base_table.read()) == [(1, 7), (2, 5)]


def test_empty_refetch_deletes_events_and_late_data_does_not_restore_them(arrive):
    def ingest_events(*fetches):
        request_keys = {"endpoint": "events", "report_id": "r"}
        batch = [
            response(hour, body, hour=hour, event_kind=kind, **request_keys)
            for hour, kind, body in fetches
        ]
        return collect_tuples(
            arrive(maintain_report_events, "raid_responses", batch).select(
                "event_kind", "pos", "amount"
            )
        )

    duplicate_events = events((1, 1, 5), (1, 1, 5))
    assert ingest_events(
        (1, "casts", duplicate_events),
        (1, "casts", duplicate_events),
        (2, "buffs", events((1, 1, 7))),
    ) == [
        ("buffs", 0, 7),
        ("casts", 0, 5),
        ("casts", 1, 5),
    ]
    assert ingest_events((5, "casts", events()), (6, "buffs", {})) == [("buffs", 0, 7)]
    assert ingest_events(
        (3, "casts", duplicate_events), (2, "buffs", events((1, 1, 7)))
    ) == [("buffs", 0, 7)]


def test_monthly_prices_count_quotes_exactly_once_on_batch_replay(arrive, monkeypatch):
    def ingest_quotes(*quotes):
        batch = [
            {
                "quote_id": quote_id,
                "item_id": 1,
                "quoted_at": quoted_at.replace(tzinfo=UTC),
                "price": price,
                "received_at": START_TIME,
            }
            for quote_id, quoted_at, price in quotes
        ]
        return collect_tuples(
            arrive(maintain_monthly_prices, "price_quotes", batch).drop("item_id")
        )

    december_ts = datetime(2019, 12, 31, 23)
    january_ts = datetime(2020, 1, 1)
    null_price_row = (date(2020, 1, 31), 1, 0, None)
    assert ingest_quotes((1, december_ts, 10.0), (2, january_ts, NAN)) == [
        (date(2019, 12, 31), 1, 1, 10.0),
        null_price_row,
    ]

    original_record = StreamingUpsertTable.record

    def fail_after_write(*args):
        original_record(*args)
        raise OSError("a failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamingUpsertTable, "record", fail_after_write)
        ingest_quotes((1, december_ts, 10.0), (3, december_ts, 20.0))
    assert ingest_quotes((3, december_ts, 20.0)) == [
        (date(2019, 12, 31), 2, 2, 15.0),
        null_price_row,
    ]
