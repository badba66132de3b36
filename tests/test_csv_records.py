"""CSV that is parsed in the JVM. The files are written by hand, and all of their contents are made up for the tests."""

import random
from datetime import UTC, datetime

import pytest

from questframe.jobs.csv_exchange import export_csv_file, load_csv_file
from questframe.operators.reshaping import create_literal_table
from questframe.session import session_settings
from questframe.sources import files
from questframe.sources.csv_single import read_single_csv, write_single_csv
from tests.helpers import create_df_from_columns, collect_tuples

# Maps each file name to its contents and the expected values of columns a and b for each record.
FILES = {
    "lone cr.csv": ("a,b\n1,x\ry\n", [["1", "x\ry"]]),
    "mixed+ends%20.csv": (
        'b,a\r\n1,2\n\r\n3,"4\r\n\n"\r\n5,6',
        [["2", "1"], ["4\r\n\n", "3"], ["6", "5"]],
    ),
    "_hidden.csv": ("a\nunderscore\n", [["underscore", None]]),
    "_day=1.csv": ("a\nonce\n", [["once", None]]),
    ".hidden.csv": ("b,b\nfirst,second\n", [[None, "first"]]),
    "marked.csv": ("\N{BYTE ORDER MARK}a,b\n1,2", [["1", "2"]]),
    "quotes[1].csv": (
        '\n"a",b\n"say ""hi"", ok",5" disk\n"""",\\\n',
        [['say "hi", ok', '5" disk'], ['"', "\\"]],
    ),
    "spaces.csv": (
        "a,b\n \n,\na,b\n#1,\0\n",
        [[" ", None], ["", ""], ["a", "b"], ["#1", "\0"]],
    ),
    "cut off.csv": ('a,b\n"x"y,"never\nclosed', [["xy", "never\nclosed"]]),
}
EXPECTED_RECORDS = sorted(
    ((name, values) for name, (_, records) in FILES.items() for values in records),
    key=repr,
)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in {1}").mkdir()
    for name, (text, _) in FILES.items():
        (tmp_path / "in {1}" / name).write_bytes(text.encode())
    return tmp_path / "in {1}"


def test_record_numbers_are_independent_of_input_splits(spark, tmp_path):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices('"""\n\n\r,,\\ aé😀', k=rng.choice([1, 2, 5, 300])))
        for _ in range(300)
    ]
    df = create_df_from_columns(
        spark, id=list(range(300)), first=texts, last=texts[::-1]
    ).repartition(5)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_single_csv(df, f"{tmp_path}/all.csv", ["id"])
    for split_bytes in (None, 331):
        actual = read_single_csv(
            spark, f"{tmp_path}/all.csv", "id bigint", split_bytes=split_bytes
        )
        assert collect_tuples(actual) == [(row[0], *row) for row in collect_tuples(df)]


def test_export_writes_expected_bytes_and_load_reads_them_back(spark, tmp_path):
    schema = "id bigint, `a,b` string, seen timestamp, tags array<int>"
    timestamp = datetime(2024, 3, 1, 0, 0, 0, 7, UTC)
    create_literal_table(
        spark, [(2, "NA", None, None), (1, ' "x" ', timestamp, [1, 2])], schema
    ).write.parquet(f"{tmp_path}/in")
    csv_path = tmp_path / "out" / "table.csv"
    for sort_column in ("seen", "id"):
        export_csv_file(spark, f"{tmp_path}/in", str(csv_path), sort_column)
    assert (
        csv_path.read_bytes()
        == b'id,"a,b",seen,tags\n1," ""x"" ",2024-03-01T00:00:00.000007Z,"[1,2]"\n2,NA,,\n'
    )
    assert [
        path.name for path in csv_path.parent.iterdir() if path.suffix != ".crc"
    ] == ["table.csv"]
    loaded = load_csv_file(spark, str(csv_path), f"{tmp_path}/loaded", schema)
    assert collect_tuples(loaded) == [
        (0, 1, ' "x" ', timestamp, [1, 2]),
        (1, 2, None, None, None),
    ]


def test_failed_export_preserves_existing_file(spark, tmp_path):
    write_single_csv(
        create_df_from_columns(spark, record_no=[None, "x"]),
        f"{tmp_path}/one.csv",
        ["record_no"],
    )
    with pytest.raises(Exception, match="made up"):
        write_single_csv(
            spark.range(1).selectExpr("string(raise_error('made up')) AS x"),
            f"{tmp_path}/one.csv",
        )
    actual = read_single_csv(spark, f"{tmp_path}/one.csv")
    assert (actual.columns, collect_tuples(actual)) == (
        ["record_no", "record_no_"],
        [(0, None), (1, "x")],
    )


def test_empty_table_writes_header_only(spark, tmp_path):
    write_single_csv(spark.range(0), f"{tmp_path}/empty.csv")
    assert (tmp_path / "empty.csv").read_text() == "id\n"
    assert collect_tuples(read_single_csv(spark, f"{tmp_path}/empty.csv")) == []


def test_concatenate_files_uses_native_concat_when_supported(
    spark, tmp_path, monkeypatch
):
    original_resolve = files.resolve
    monkeypatch.setattr(
        files,
        "resolve",
        lambda *args: (
            original_resolve(*args)[0].getRawFileSystem(),
            original_resolve(*args)[1],
        ),
    )
    for name in "ab":
        (tmp_path / name).write_text(name)
    files.concatenate_files(
        spark, [f"{tmp_path}/b", f"{tmp_path}/a"], f"{tmp_path}/whole"
    )
    assert (tmp_path / "whole").read_text() == "ba"
