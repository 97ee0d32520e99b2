"""Surrogates preserve entity type, format, gender, script and coreference. All personal data is synthetic."""

import re
from ipaddress import IPv6Address

import pytest
from pyspark.sql.functions import col, lit, regexp_extract_all

from chalklake.llm import queries
from chalklake.llm.entities import GIVEN_NAMES, find_mentions, luhn_remainder
from chalklake.llm.personal_data import assign_surrogates, replace_personal_data
from chalklake.llm.surrogates import generate_surrogate
from chalklake.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support.compare import assert_same_rows

KEY = b"made up for the test"
TEXTS = [
    "😀 Maria Schmidt met Mr. Okafor. Later Ms. Schmidt, or Maria, thanked Okafor.",
    "Иван Петров и Анна Петрова; Maria Schmidt",
    "Call +1 (511) 555-6887 or 511.555.6887, not +44 20 7946 0958.",
    "Jo.Doe7@mail.example.com, jo.doe7@mail.example.com",
    "4111 1111 1111 1111 from 203.0.113.7 as 078-05-1120",
    "Pay to GB82 WEST 1234 5698 7654 32, or GB82WEST12345698765432, not BE68 5390 0754 7034 BIC unknown.",
    "Write to o'brien@example.org or ring +44 (0)20 7946 0958.",
]
NON_PII_TEXTS = [
    "Order 4111111111111112 or 9000000000000001 of version 1.2.3.4.5 or 300.1.1.1",
    "Maria saw New York on 2025-03-01 at 127.0.0.1",
    "Part GB83 WEST 1234 5698 7654 32 was logged at 2025:03:01 by face::add::bee",
]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


@pytest.fixture(scope="module")
def replaced(spark):
    return sorted(
        replace_personal_data(make_documents_df(spark, enumerate(TEXTS)), KEY).collect()
    )


def surrogates(row):
    return [row.text[span.start : span.end] for span in row.surrogates]


def test_names_preserve_gender_and_coreference_within_and_across_documents(replaced):
    given_name, surname, other_surname, *_ = surrogates(replaced[0])
    assert (
        replaced[0].text
        == f"😀 {given_name} {surname} met Mr. {other_surname}. Later Ms. {surname}, or {given_name}, thanked {other_surname}."
    )
    assert given_name in GIVEN_NAMES["female", "LATIN"]
    assert len({given_name, surname, other_surname, "Maria", "Schmidt", "Okafor"}) == 6
    assert replaced[1].text.endswith(f"; {given_name} {surname}")


def test_names_preserve_script(replaced):
    male_name, male_surname, female_name, female_surname, *_ = surrogates(replaced[1])
    assert (
        male_name in GIVEN_NAMES["male", "CYRILLIC"]
        and female_name in GIVEN_NAMES["female", "CYRILLIC"]
    )
    assert re.fullmatch(
        "[А-Я][а-я]{3}ов [А-Я][а-я]{3}ова", f"{male_surname} {female_surname}"
    )
    assert not re.search("Иван|Анна|Петр", replaced[1].text)
    assert re.fullmatch(
        r"[一-鿿]{2}@[a-z]{4}\.cn", generate_surrogate(KEY, "email", "小明@mail.cn", 0)
    )


def test_multipart_names_are_fully_replaced(spark):
    cases = {
        "Mary Jane Watson left.": ("{} {} {} left.", ["female", "female", "family"]),
        "Ask John F. Okafor": ("Ask {} F. {}", ["male", "family"]),
        "Dr. Hans von Taub": ("Dr. {} von {}", ["male", "family"]),
        "Mr. van der Berg": ("Mr. van der {}", ["family"]),
        "Señor Ibarra de Madrid": ("Señor {} de Madrid", ["family"]),
        "Анна Сергеевна Иванова": ("{} {} {}", ["female", "family", "family"]),
    }
    rows = sorted(
        replace_personal_data(make_documents_df(spark, enumerate(cases)), KEY).collect()
    )
    for row, (template, kinds) in zip(rows, cases.values(), strict=True):
        assert [span.kind for span in row.surrogates] == kinds
        assert row.text == template.format(*surrogates(row))
        assert not re.search("Watson|Okafor|Taub|Berg|Ibarra|Серге|Иванов", row.text)
    assert re.fullmatch(r"\w+ \w+евна \w+ова", rows[-1].text)


def test_equivalent_ipv6_notations_share_a_surrogate(spark):
    addresses = [
        "2001:db8:85a3::8a2e:370:7334",
        "2001:0DB8:85A3:0000:0000:8A2E:0370:7334",
        "fd12:abcd::a",
    ]
    rows = sorted(
        replace_personal_data(
            make_documents_df(spark, enumerate(addresses)), KEY
        ).collect()
    )
    short, full, other = (IPv6Address(row.text) for row in rows)
    assert short == full != other and not {short, other} & set(
        map(IPv6Address, addresses)
    )
    assert [row.text for row in rows[:2]] == [short.compressed, short.exploded.upper()]
    assert [len(row.text) for row in rows] == list(map(len, addresses))


def test_numbers_and_addresses_preserve_format_and_validity(replaced):
    assert [shape(row.text) for row in replaced[2:]] == list(map(shape, TEXTS[2:]))
    for row, text in zip(replaced[2:], TEXTS[2:]):
        before, after = find_mentions(text), find_mentions(row.text)
        assert (
            [mention[:3] for mention in after]
            == [mention[:3] for mention in before]
            == row.surrogates
        )
        assert not {mention.value for mention in before} & {
            mention.value for mention in after
        }
        assert len({mention.value for mention in after}) == len(
            {mention.value for mention in before}
        )
    assert luhn_remainder(surrogates(replaced[4])[0].replace(" ", "")) == 0
    assert [[span.kind for span in row.surrogates] for row in replaced[5:]] == [
        ["iban"] * 3,
        ["email", "phone"],
    ]


def test_surrogates_are_deterministic_per_key():
    candidates = [
        generate_surrogate(key, "phone", "5115556887", 0)
        for key in (KEY, KEY, b"another")
    ]
    assert candidates[0] == candidates[1] != candidates[2]


def test_surrogates_do_not_collide_in_small_value_spaces(spark):
    surnames = [
        ("family", consonant + vowel)
        for consonant in "BCDFGHJKLMNP"
        for vowel in "aeiou"
    ]
    given_names = [
        ("female", name) for name in [*GIVEN_NAMES["female", "GREEK"], "Ζωή", "Άννα"]
    ]
    assignments = assign_surrogates(
        spark.createDataFrame((surnames + given_names) * 2, ["kind", "value"]), KEY
    ).collect()
    assert sorted(row[:2] for row in assignments) == sorted(surnames + given_names)
    assert len({row.surrogate for row in assignments}) == len(assignments)
    assert all(
        row.surrogate != row.value and (row.kind, row.surrogate) not in surnames
        for row in assignments
    )


@pytest.mark.parametrize("rows", [[*EDGE_CASE_ROWS, *enumerate(NON_PII_TEXTS)], []])
def test_texts_without_pii_are_unchanged(spark, rows):
    assert_same_rows(
        replace_personal_data(make_documents_df(spark, rows), KEY),
        [(*row, []) for row in rows],
    )


def test_rows_with_null_or_duplicate_ids_are_all_pseudonymized(spark, replaced):
    rows = [(None, TEXTS[3]), (1, TEXTS[3]), (1, TEXTS[3]), (1, f"{TEXTS[4]}\n" * 2000)]
    expected = [
        (None, replaced[3].text),
        *[(1, replaced[3].text)] * 2,
        (1, f"{replaced[4].text}\n" * 2000),
    ]
    assert_same_rows(
        replace_personal_data(make_documents_df(spark, rows), KEY).drop("surrogates"),
        expected,
    )


def test_pseudonymous_documents_leak_no_emails_ips_or_phone_numbers(spark, medium_dir):
    pii_matches = regexp_extract_all(
        "original", lit(r"\S+@[a-z0-9.]+|\(\d+\) 555-\d+|\d+\.\d+\.\d+\.\d+"), 0
    )
    original_df = read_table(spark, medium_dir, "documents").select(
        "doc_id", col("text").alias("original")
    )
    rows = (
        queries.pseudonymous_documents(spark, medium_dir)
        .join(original_df, "doc_id")
        .withColumn("found", pii_matches)
    )
    rows = rows.collect()
    assert len(rows) == original_df.count() and sum(len(row.found) for row in rows) > 20
    assert not any(value in row.text for row in rows for value in row.found)
    assert all(
        row.text == row.original
        for row in rows
        if not re.search(r"\d\d", row.original) and not row.found
    )
