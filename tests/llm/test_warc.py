"""All pages and archives here, including the damaged ones, are made up for the tests."""

import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime

from pyspark.sql.functions import col, lit, size

from questframe.llm import queries, queries_sql
from questframe.llm.captures import (
    assemble_captures,
    get_metadata_field,
    resolve_revisits,
)
from questframe.llm.warc import UNREADABLE, read_records, write_archives
from questframe.operators.reshaping import create_literal_table
from tests.helpers import assert_same_table, run_sql, collect_tuples

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)
EDGE_CASE_BODY = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00" * 5


def pages(spark, rows):
    df = create_literal_table(spark, rows, "page_id bigint, url string, html string")
    return df.withColumns(
        {name: lit("clash") for name in ("payload", "digest", "capture", "original")}
    )


def record(kind, record_id, *concurrent_ids, block=""):
    headers = [
        f"warc-type: {kind}",
        *(f"WARC-Concurrent-To:\r\n <{other_id}>" for other_id in concurrent_ids),
    ]
    headers += [f"WARC-Record-ID: <{record_id}>"] * bool(record_id)
    return "\r\n".join(
        ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", block, "", ""]
    ).encode()


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        (1, "http://a.example/x y\r\n", EDGE_CASE_BODY),
        (2, None, None),
        (3, "", "long " * 500_000),
        (None, "u", "no id"),
    ]
    write_archives(
        pages(spark, [*rows, rows[0]]),
        f"{tmp_path}/archives",
        NOON,
        pages_per_archive=1,
    )
    captures = assemble_captures(read_records(spark, f"{tmp_path}/archives"))
    actual = captures.select(
        get_metadata_field("page-id"),
        "target_uri",
        "response.payload",
        size("requests"),
    )
    assert collect_tuples(actual) == [
        (None, "u", b"no id", 1),
        ("1", "http://a.example/x%20y%20%20", EDGE_CASE_BODY.encode(), 1),
        ("2", "about:blank", b"", 1),
        ("3", "", b"long " * 500_000, 1),
    ]


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    write_archives(
        pages(spark, [(1, "u", "one"), (2, "v", "two")]).coalesce(1),
        f"{tmp_path}/archives",
        NOON,
    )
    (archive,) = tmp_path.glob("archives/*.warc.gz")
    remaining, record_types = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        raw_headers, _, block = decompressor.decompress(remaining).partition(
            b"\r\n\r\n"
        )
        headers = dict(
            line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
        )
        assert (
            decompressor.eof and block[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert headers["WARC-Date"] == "2024-03-01T12:00:00Z"
        remaining = decompressor.unused_data
        record_types = [*record_types, headers["WARC-Type"]]
    assert record_types == ["request", "response", "metadata"] * 2


def test_links_resolve_in_both_directions_and_across_files(spark, tmp_path):
    first = [
        record("warcinfo", "i"),
        record("request", "q1"),
        record("request", "q2", "r2"),
        record("response", "r3"),
    ]
    second = [
        record("response", "r1", "q1"),
        record("metadata", "m1", "q1"),
        record("revisit", "r2"),
        record("metadata", "m2", "r3", "r2", "q1"),
        record("metadata", "m3", "r2"),
        record("request", "q2", "r2"),
        record("request", "lost", "absent"),
        record("response", None, block="no id"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first))
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(b"".join(second)))
    captures = assemble_captures(read_records(spark, str(tmp_path)))
    id_columns = [
        col(f"{name}.record_id").alias(name) for name in ("requests", "metadata")
    ]
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(
            captures.select("capture_id", "response.record_type", *id_columns)
        )
    }
    assert actual.pop("<r1>") == ("response", ["<q1>"], ["<m1>"])
    assert actual.pop("<r2>") == ("revisit", ["<q2>"], ["<m2>", "<m3>"])
    assert actual.pop("<lost>") == (None, ["<lost>"], [])
    assert list(actual.values()) == [("response", [], [])] * 2


def test_oversized_capture_is_split_into_bounded_rows(spark, tmp_path, either_size):
    metadata_ids = [f"m{i}" for i in range(400)]
    revisit = record("revisit", "again").replace(
        b"Content-Length", b"WARC-Refers-To: <hot>\r\nContent-Length"
    )
    records = [
        record("response", "hot"),
        *(record("metadata", record_id, "hot") for record_id in metadata_ids),
    ]
    (tmp_path / "crawl.warc").write_bytes(
        b"".join([*records, revisit, record("request", "q", "again")])
    )
    captures = assemble_captures(read_records(spark, str(tmp_path)), records_per_row=50)
    unsplit, *parts = (
        resolve_revisits(captures, col("part")).orderBy("capture_id", "part").collect()
    )

    assert (
        unsplit.capture_id,
        unsplit.part,
        len(unsplit.requests),
        unsplit.original,
    ) == ("<again>", 0, 1, 0)
    assert {row.capture_id for row in parts} == {"<hot>"}
    assert [row.part for row in parts if row.response] == [0]
    assert sorted(entry.record_id for row in parts for entry in row.metadata) == sorted(
        f"<{record_id}>" for record_id in metadata_ids
    )
    assert max(len(row.metadata) for row in parts) <= 75


def test_links_resolve_through_duplicated_hot_key_record(spark, tmp_path, as_if_large):
    metadata_ids = [f"m{i}" for i in range(300)]
    requests = [record("request", "hot", "r")] * 200
    records = [
        record("response", "r"),
        *requests,
        *(record("metadata", record_id, "hot") for record_id in metadata_ids),
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    (capture,) = assemble_captures(read_records(spark, str(tmp_path))).collect()
    assert (
        capture.capture_id,
        [request.record_id for request in capture.requests],
    ) == ("<r>", ["<hot>"])
    assert sorted(entry.record_id for entry in capture.metadata) == sorted(
        f"<{record_id}>" for record_id in metadata_ids
    )


def test_corrupt_file_returns_valid_records_and_error_row(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record("response", "r1") + record("response", "r2", block="x" * 50)[:-20]
    )
    (tmp_path / "noise.warc.gz").write_bytes(b"\x1f\x8b not gzip")
    (tmp_path / "empty.warc").write_bytes(b"")
    actual = read_records(spark, str(tmp_path)).select(
        "record_type", col("error").isNotNull()
    )
    assert collect_tuples(actual) == [
        ("response", False),
        (UNREADABLE, True),
        (UNREADABLE, True),
    ]


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits(
    spark, tmp_path, either_size
):
    bodies = ["é" * 50, "x" * 99, None, "", EDGE_CASE_BODY]
    rows = [
        (page_id, f"http://a.example/{page_id}", bodies[page_id % 5])
        for page_id in range(20, 0, -1)
    ]
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    archived = queries.archived_pages(spark, str(tmp_path))
    assert_same_table(archived, run_sql(tmp_path, queries_sql.ARCHIVED_PAGES))
    assert collect_tuples(archived.groupBy("refers_to").count()) == [
        (None, 14),
        (4, 3),
        (5, 3),
    ]


def test_empty_input_returns_no_captures(spark, tmp_path):
    pages(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert collect_tuples(queries.archived_pages(spark, str(tmp_path))) == []


def test_query_matches_sql(spark, small_tables):
    assert_same_table(
        queries.archived_pages(spark, small_tables),
        run_sql(small_tables, queries_sql.ARCHIVED_PAGES),
    )


def test_query_rerun_with_duplicate_pages_matches_reference(spark, tmp_path):
    rng = random.Random(9)
    first_id_by_payload = {}
    expected = []
    bodies = [
        None,
        "",
        EDGE_CASE_BODY,
        "x" * 99,
        "é" * 50,
        *(rng.randbytes(80).hex() for _ in range(40)),
    ]
    rows = [
        (page_id, f"https://example.org/{page_id % 9}", rng.choice(bodies))
        for page_id in range(150)
    ]
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    pages(spark, rows + rows[:5]).write.parquet(f"{tmp_path}/pages.parquet")
    write_archives(
        pages(spark, [(-1, "earlier", "run")]), f"{tmp_path}/out/archives", NOON
    )
    assert (
        collect_tuples(queries.archived_pages(spark, str(tmp_path), f"{tmp_path}/out"))
        == expected
    )
