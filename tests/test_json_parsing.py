import json

from pyspark.sql.functions import col

from questframe.operators.json_parsing import with_parsed_json
from questframe.payloads.field_census import field_census
from tests.helpers import create_df_from_columns, get_physical_plan, collect_tuples

SCHEMA = "struct<a: bigint, items: array<struct<b: string, c: double>>>"
DOCUMENT = '{"a": 1, "other": [1, {"x": null}, true], "items": [{"b": "q\\"\\u00e9", "c": -2.5e1}, null, {"c": 3}]}'


def parse(spark, texts):
    parsed = with_parsed_json(
        create_df_from_columns(spark, text=texts), col("text"), SCHEMA
    )
    return {
        text: (well_formed, body) for text, well_formed, body in collect_tuples(parsed)
    }


def is_valid_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return False
    return True


def test_well_formed_flag_matches_stdlib_json(spark):
    # These inputs are deliberately corrupted for the test.
    truncated = [DOCUMENT[:end] for end in range(len(DOCUMENT) + 1)] + [
        DOCUMENT[start:] for start in range(len(DOCUMENT))
    ]
    deletions = [DOCUMENT[:i] + DOCUMENT[i + 1 :] for i in range(len(DOCUMENT))]
    insertions = [
        DOCUMENT[:i] + char + DOCUMENT[i:]
        for i in range(len(DOCUMENT) + 1)
        for char in ',]}"x0\n'
    ]
    edge_cases = [
        None,
        " ",
        "null",
        "12",
        '"x"',
        "{'a': 1}",
        '{"a": NaN}',
        "{} {}",
        "{},{}",
        "<html></html>",
        "[1,]",
        "/**/{}",
        '{"a":7}],"x":[2',
        '{"a":7}]},"x":{"y":[2',
        '{"a":7}]},"_frame":{"y":[2',
        '{"a":7}],"x":[]}}',
        '{"a":"mistyped"}],"x":[2',
    ]
    parsed = parse(spark, truncated + deletions + insertions + edge_cases)
    assert [
        text
        for text, (well_formed, _) in parsed.items()
        if well_formed != is_valid_json(text)
    ] == []
    assert all(body is None for well_formed, body in parsed.values() if not well_formed)


def test_fields_are_parsed_with_declared_types(spark):
    items = [{"b": 'q"é', "c": -25.0}, None, {"b": None, "c": 3.0}]
    assert parse(spark, [DOCUMENT]) == {DOCUMENT: (True, {"a": 1, "items": items})}


def test_type_mismatch_does_not_affect_other_fields(spark):
    expected = {
        '{"a": [], "items": [{"b": "x"}, 3, {"b": "y"}]}': {
            "a": None,
            "items": [{"b": "x", "c": None}, None, {"b": "y", "c": None}],
        },
        '{"items": {"b": "x"}, "a": 9007199254740993}': {
            "a": 9007199254740993,
            "items": None,
        },
        '{"A": 1, "_trouble": "x", "_end": false}': {"a": None, "items": None},
        '[{"a": 1}]': None,
        '{"a": 1, "a": 2, "items": 3}': {"a": 2, "items": None},
        '{"a": 2.7, "items": [{"c": "1.5"}, {"c": true}]}': {
            "a": None,
            "items": [{"b": None, "c": None}] * 2,
        },
        '{"a": "12", "items": [{"b": "x", "c": 1e300}]}': {
            "a": None,
            "items": [{"b": "x", "c": 1e300}],
        },
    }
    assert parse(spark, list(expected)) == {
        text: (True, body) for text, body in expected.items()
    }


def test_filters_do_not_duplicate_from_json_in_plan(spark):
    parsed = with_parsed_json(spark.range(3), col("id").cast("string"), SCHEMA)
    assert (
        get_physical_plan(
            parsed.filter("well_formed AND body.a > 0 AND size(body.items) > 0")
        ).count("from_json")
        == 1
    )


def test_only_true_and_false_parse_as_booleans(spark):
    df = create_df_from_columns(spark, text=['[true, 7, "true", false, 0]'])
    parsed = with_parsed_json(df, col("text"), "array<boolean>")
    assert collect_tuples(parsed.select("body")) == [([True, None, None, False, None],)]


def test_field_census_skips_malformed_and_null_payloads(spark):
    payloads = create_df_from_columns(
        spark, payload=['{"a":1}],"x":[2', None, "[" * 100_000, '{"a": 1}']
    )
    assert collect_tuples(field_census(payloads, [])) == [
        ("$.a", "number", 1, 1, 1.0, 1.0)
    ]
