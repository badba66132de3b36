"""Tests for PII pseudonymisation. All addresses, numbers and secrets are synthetic or published examples."""

import random
import re
from datetime import datetime, timedelta

import pytest

from questframe.llm import queries
from questframe.llm.feistel import FeistelCipher
from questframe.llm.personal_data import PII_TYPES, iban_check_digits, luhn_check_digit
from questframe.llm.pseudonyms import pseudonymise, restore
from tests.helpers import get_physical_plan, collect_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    corpus,
    sort_by_id,
    edge_case_rows,
    table_rows,
)

SECRET = b"made-up secret"
VALID_PII = [
    ("card", "4111111111111111"),
    ("card", "4111-1111-1111-1111"),
    ("card", "3782 822463 10005"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("ssn", "078-05-1120"),
    ("phone", "+1 (212) 555-0147"),
    ("phone", "212.555.0147"),
    ("phone", "+44 20 7946 0958"),
    ("ip_address", "203.0.113.42"),
    ("date", "2024-02-29"),
    ("date", "29.02.2024"),
    ("date", "February 29, 2024"),
    ("date", "02/29/2024"),
    ("date", "29/02/2024"),
    ("date", "29-02-2024"),
    ("date", "02-29-2024"),
    ("card", "3056 930902 5904"),
    ("card", "6011 0000 0000 0000 001"),
    ("iban", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"),
    ("phone", "212 555 0147"),
    ("date", "Mar 15, 2024"),
    ("email", "Añya.doe42@mail.example.com"),
]
INVALID_PII = "4111111111111112 DE88370400440532013000 666-05-1120 112-555-0147 1.2.3.256 1.2.3.4.5 2023-02-29 3.14 a@b x42"


def shape(text):
    return re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "0", text))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_cipher_is_an_invertible_permutation(size):
    ciphertexts = [
        FeistelCipher(SECRET).permute(value, size, "tweak") for value in range(size)
    ]
    assert sorted(ciphertexts) == list(range(size))
    assert [
        FeistelCipher(SECRET, inverse=True).permute(ciphertext, size, "tweak")
        for ciphertext in ciphertexts
    ] == list(range(size))


def test_secret_and_tweak_each_change_the_permutation():
    cases = [(SECRET, "a"), (SECRET, "b"), (b"another", "a")]
    assert (
        len(
            {FeistelCipher(secret).permute(5, 10**12, tweak) for secret, tweak in cases}
        )
        == 3
    )


def test_check_digits_match_published_examples():
    assert luhn_check_digit("7992739871") == "3"
    assert iban_check_digits("GB", "WEST12345698765432") == "82"


def test_pseudonyms_are_format_preserving_consistent_and_reversible(spark):
    text = "; ".join(value for _, value in VALID_PII) + "."
    docs_df = corpus(
        spark,
        [
            text,
            f"again: {text}",
            INVALID_PII,
            "at 2024-02-29T10:30 from 10.0.0.1 4111111111111111",
        ],
    )
    pseudonymised_df = pseudonymise(docs_df, SECRET)
    first_row, second_row, invalid_row, adjacent_row = pseudonymised_df.orderBy(
        "doc_id"
    ).collect()

    assert [entry.kind for entry in first_row.pseudonyms] == [
        kind for kind, _ in VALID_PII
    ]
    pseudonyms = [entry.pseudonym for entry in first_row.pseudonyms]
    assert first_row.text == "; ".join(pseudonyms) + "."
    for (kind, value), pseudonym in zip(VALID_PII, pseudonyms, strict=True):
        assert pseudonym != value
        assert shape(pseudonym) == shape(value)
        assert PII_TYPES[kind].pseudonym(pseudonym, FeistelCipher(SECRET)) is not None

    assert second_row.text == f"again: {first_row.text}"
    assert pseudonyms[0] == pseudonyms[1].replace("-", "")
    assert re.sub(r"\D", "", pseudonyms[6]) == "1" + pseudonyms[7].replace(".", "")
    assert (
        len(
            set(
                map(
                    datetime.strptime,
                    pseudonyms[10:14],
                    ["%Y-%m-%d", "%d.%m.%Y", "%B %d, %Y", "%m/%d/%Y"],
                )
            )
        )
        == 1
    )
    assert (invalid_row.text, invalid_row.pseudonyms) == (INVALID_PII, [])
    assert [entry.kind for entry in adjacent_row.pseudonyms] == [
        "date",
        "ip_address",
        "card",
    ]
    assert collect_tuples(restore(pseudonymised_df, SECRET)) == collect_tuples(docs_df)


@pytest.mark.parametrize("day_first", [False, True])
def test_date_pseudonyms_are_consistent_across_formats(spark, day_first):
    dates = [datetime(2024, 1, 1) + timedelta(offset) for offset in range(366)]
    preferred_format, fallback_format = (
        ("%d/%m/%Y", "%m-%d-%Y") if day_first else ("%m/%d/%Y", "%d-%m-%Y")
    )
    formats_per_date = [
        ["%Y-%m-%d", "%d.%m.%Y", "%d %B %Y", preferred_format]
        + [fallback_format] * (date.day > 12)
        for date in dates
    ]
    docs_df = corpus(
        spark,
        [
            "; ".join(map(date.strftime, formats))
            for date, formats in zip(dates, formats_per_date)
        ],
    )
    pseudonymised_rows = collect_tuples(
        pseudonymise(docs_df, SECRET, day_first=day_first)
    )
    parsed_dates = [
        set(map(datetime.strptime, row[1].split("; "), formats))
        for row, formats in zip(pseudonymised_rows, formats_per_date)
    ]
    assert {len(parsed) for parsed in parsed_dates} == {1}
    assert len(set.union(*parsed_dates)) == 366 and not any(
        date in parsed for date, parsed in zip(dates, parsed_dates)
    )


def test_replaces_exactly_the_values_accepted_by_reference_validators(spark):
    def is_valid_card(value):
        digits = [int(digit) for digit in value[::-1] if digit.isdigit()]
        return (
            sum(digits[::2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
        ) % 10 == 0

    def is_valid_date(value):
        try:
            return bool(datetime.strptime(value, "%Y-%m-%d"))
        except ValueError:
            return False

    validators = {
        "4###############": is_valid_card,
        "5### #### #### ####": is_valid_card,
        "DE####################": lambda value: int(f"{value[4:]}1314{value[2:4]}") % 97
        == 1,
        "###-##-####": lambda value: int(value[:3]) not in (0, 666, *range(900, 1000))
        and value[4:6] != "00",
        "### ### ####": lambda value: min(value[0], value[4]) > "1",
        "2##.1#.#.2##": lambda value: max(map(int, value.split("."))) < 256,
        "20##-0#-##": is_valid_date,
    }
    rng = random.Random(2)
    cases = [
        (re.sub("#", lambda _: str(rng.randrange(10)), template), validator)
        for template, validator in [*validators.items()] * 300
    ]
    pseudonymised_rows = collect_tuples(
        pseudonymise(
            corpus(spark, [f"see {value}, please" for value, _ in cases]), SECRET
        )
    )
    for (value, is_valid), row in zip(cases, pseudonymised_rows, strict=True):
        output_value = row[1].removeprefix("see ").removesuffix(", please")
        assert (output_value != value) == is_valid(value) == is_valid(output_value)


def test_detects_pii_adjacent_to_other_numbers(spark):
    cases = [
        ("since 2023 {}", "4111 1111 1111 1111"),
        ("order 0042 1999 {} 12/27", "5555-5555-5555-4444"),
        ("{} 003", "4111 1111 1111 1111"),
        ("voucher AB12 {}", "4111 1111 1111 1111"),
        ("{} 250 euros", "BE68 5390 0754 7034"),
        ("{} BANK 2024", "ES91 2100 0418 4502 0005 1332"),
        ("1.2.3.256 17 {}", "29 February 2024"),
    ]
    texts = [
        text for template, value in cases for text in (value, template.format(value))
    ]
    pseudonymised_texts = [
        row.text
        for row in pseudonymise(corpus(spark, texts), SECRET)
        .orderBy("doc_id")
        .collect()
    ]
    for (template, value), standalone, embedded in zip(
        cases, pseudonymised_texts[::2], pseudonymised_texts[1::2], strict=True
    ):
        assert standalone != value
        assert embedded == template.format(standalone)


def test_detects_pii_at_both_ends_of_long_number_sequence(spark):
    numbers = " 0000" * 50_000
    (row,) = pseudonymise(
        corpus(spark, [f"2024-02-29{numbers} 078-05-1120"]), SECRET
    ).collect()
    date, ssn = row.pseudonyms
    assert (date.kind, ssn.kind, row.text) == (
        "date",
        "ssn",
        f"{date.pseudonym}{numbers} {ssn.pseudonym}",
    )


def test_edge_case_rows_pass_through_unchanged(spark):
    pseudonymised_rows = collect_tuples(
        pseudonymise(corpus(spark, edge_case_rows()), SECRET)
    )
    assert sort_by_id(pseudonymised_rows) == sort_by_id(
        (*row, *CONFLICTING_COLUMN_NAMES, []) for row in edge_case_rows()
    )
    assert collect_tuples(pseudonymise(corpus(spark, []), SECRET)) == []


def test_replaces_only_selected_pii_types_and_rejects_empty_secret(spark):
    (row,) = pseudonymise(
        corpus(spark, ["2024-02-29 078-05-1120"]), SECRET, kinds=["ssn"]
    ).collect()
    assert row.text.startswith("2024-02-29 ") and "078-05-1120" not in row.text
    with pytest.raises(ValueError, match="secret"):
        pseudonymise(corpus(spark, []), b"")


def test_query_replaces_emails_phone_numbers_and_ips_without_shuffle(
    spark, small_tables, monkeypatch
):
    monkeypatch.delenv(queries.SECRET_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="need a secret"):
        queries.pseudonymised_documents(spark, small_tables)
    monkeypatch.setenv(queries.SECRET_ENV_VAR, SECRET.decode())
    result_df = queries.pseudonymised_documents(spark, small_tables)
    output_texts = dict(collect_tuples(result_df.select("doc_id", "text")))
    pii_pattern = re.compile(r"[\w.]+@[\w.]+|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+")
    for doc_id, text in table_rows(small_tables, "documents", "doc_id", "text"):
        assert not set(pii_pattern.findall(text)) & set(
            pii_pattern.findall(output_texts[doc_id])
        )
        assert shape(output_texts[doc_id]) == shape(text)
        assert output_texts[doc_id] == text or re.search(r"\d", text)
    assert "Exchange" not in get_physical_plan(result_df)
