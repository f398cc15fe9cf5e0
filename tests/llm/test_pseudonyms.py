"""Tests for PII detection, pseudonym formats and pseudonym consistency across a corpus.

All names, addresses and numbers in this module are synthetic.
"""

import re
from ipaddress import IPv6Address

import pytest

from stationcast.llm import entities
from stationcast.llm.entities import GIVEN_NAMES, find_mentions
from stationcast.llm.pseudonyms import pseudonymise
from stationcast.llm.surrogates import SurrogateGenerator
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    create_partitioned_df,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

KEY = b"made up for the test"


def get_pseudonyms(spark, texts: list[str], key: bytes = KEY) -> list[list[str]]:
    rows = collect_sorted(pseudonymise(create_docs_df(spark, texts), key))
    return [[row.text[span.start : span.end] for span in row.replaced] for row in rows]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("to ...jö.7@mail.example.com.", [("email", "jö.7@mail.example.com")]),
        ("+1 (017) 555-7713,", [("phone", "(017) 555-7713")]),
        ("017-555-7713", [("phone", "017-555-7713")]),
        ("+33 1 23 45 67 89", [("phone", "1 23 45 67 89")]),
        ("+10175557713", [("phone", "0175557713")]),
        ("at 10.0.255.7. Not 1.2.3.4.5 or 300.1.1.1", [("ipv4", "10.0.255.7")]),
        ("4111 1111 1111 1111, not 1234567890123", [("card", "4111 1111 1111 1111")]),
        ("078-05-1120 on 2024-05-17, version 2.0", [("ssn", "078-05-1120")]),
        ("DE89 3704 0044 0532 0130 00", [("iban", "DE89 3704 0044 0532 0130 00")]),
        ("Dear Mary Vale, Vale", [("given_name", "Mary"), *[("surname", "Vale")] * 2]),
        ("Prof. Dr. Quill met Mary. Then Rome", [("surname", "Quill")]),
        ("John Q. Vale", [("given_name", "John"), ("surname", "Vale")]),
        ("Anna van der Quill", [("given_name", "Anna"), ("surname", "Quill")]),
        ("Mrs. O'Vale's", [("surname", "O'Vale")]),
        ("Mr. Orvo Quill", [("surname", "Orvo"), ("surname", "Quill")]),
        ("tel. 01 23 45 67 89.", [("phone", "01 23 45 67 89")]),
        ("017 555 7713, +1 017 555 7713", [("phone", "017 555 7713")] * 2),
        ("01 02 03 04 05 06 07 and 700 800 900 1000", []),
        ("source:2001:db8::8a2e:370.", [("ipv6", "2001:db8::8a2e:370")]),
        ("::ffff:10.0.0.7", [("ipv4", "10.0.0.7")]),
        ("00:00:5e:00:53:af", [("mac", "00:00:5e:00:53:af")]),
        (f"12:30:45 rows[1::2] face::add {'a1:' * 15}a1", []),
    ],
)
def test_finds_entity_mentions(text, expected):
    assert [
        (m.kind, text[m.start : m.end]) for m in find_mentions(text, GIVEN_NAMES)
    ] == expected


def test_pseudonyms_preserve_format_and_have_valid_check_digits(spark):
    originals = [
        "Ann.Lee7@mail.example.com",
        "(017) 555-7713",
        "192.168.7.20",
        "4111-1111-1111-1111",
        "GB82 WEST 1234 5698 7654 32",
    ]
    (pseudonyms,) = get_pseudonyms(spark, [" and ".join(originals)])

    def to_format_mask(text: str) -> str:
        return re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))

    assert list(map(to_format_mask, pseudonyms)) == list(map(to_format_mask, originals))
    assert not set(pseudonyms) & set(originals)
    assert entities.luhn_remainder(pseudonyms[3].replace("-", "")) == 0
    assert entities.iban_remainder(pseudonyms[4].replace(" ", "")) == 1


def test_given_names_are_permuted_within_gender_and_script():
    generator = SurrogateGenerator(KEY, GIVEN_NAMES)
    name_mapping = {
        name: generator.propose("given_name", name, 0) for name in GIVEN_NAMES
    }
    assert sorted(name_mapping.values()) == sorted(GIVEN_NAMES)
    for original, pseudonym in name_mapping.items():
        assert original != pseudonym and GIVEN_NAMES[original] == GIVEN_NAMES[pseudonym]
        assert entities.get_script(original[0]) == entities.get_script(pseudonym[0])


def test_entity_variants_share_a_pseudonym_under_same_key(spark):
    texts = [
        "Mary Quill, a@b.example, +1 (017) 555-7713, Иван Тестов",
        "MARY QUILL, A@B.EXAMPLE, 017.555.7713, Ольга Тестова",
    ]
    first, second = get_pseudonyms(spark, texts)
    assert [name.upper() for name in first[:3]] == second[:3]
    assert re.sub(r"\D", "", first[3]) == re.sub(r"\D", "", second[3])
    assert first[5] == second[5] and re.fullmatch("[А-Я][а-я]{3}", first[5])
    other_key_generator = SurrogateGenerator(b"another key", GIVEN_NAMES)
    assert other_key_generator.propose("email", "a@b.example", 0) != first[2]


def test_network_addresses_map_consistently_and_preserve_notation(spark):
    texts = [
        "2001:db8::7 and 00:00:5e:00:53:af",
        "2001:0DB8:0000:0000:0000:0000:0000:0007 and 00-00-5E-00-53-AF",
    ]
    (compressed_ip, colon_mac), (exploded_ip, dash_mac) = get_pseudonyms(spark, texts)
    assert re.fullmatch("[0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]", compressed_ip)
    assert exploded_ip == IPv6Address(compressed_ip).exploded.upper()
    assert dash_mac == colon_mac.upper().replace(":", "-")
    assert compressed_ip not in texts[0] and colon_mac not in texts[0]


def test_pseudonyms_never_collide_with_each_other_or_originals(spark):
    # Use 400 of the 6561 addresses in this format so that many first attempts collide.
    addresses = [".".join(f"{number:o}") for number in range(600, 1000)]
    pseudonyms = [
        doc_pseudonyms[0]
        for doc_pseudonyms in get_pseudonyms(spark, addresses + addresses[::-1])
    ]
    assert pseudonyms[:400] == pseudonyms[:399:-1]
    assert len(set(pseudonyms)) == 400 and not set(pseudonyms) & set(addresses)


def test_rows_with_null_ids_get_same_pseudonyms(spark):
    addresses = [".".join(f"{number:o}") for number in range(600, 1000)]
    null_id_df = pseudonymise(
        create_partitioned_df(spark, [(None, address) for address in addresses]), KEY
    )
    assert sorted([row.text] for row in null_id_df.collect()) == sorted(
        get_pseudonyms(spark, addresses)
    )


def test_non_pii_content_is_unchanged(spark):
    long_text = generate_text(1, 400_000)
    pii_text = f"{long_text} 10.1.2.3 é"
    rows = [
        (None, "from 10.1.2.3"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, pii_text),
        (50, pii_text),
    ]
    docs_df = with_conflicting_columns(create_partitioned_df(spark, rows))
    result_df = pseudonymise(docs_df, KEY)
    null_id_row, *edge_case_rows, pii_row, duplicate_row = collect_sorted(result_df)
    assert result_df.columns == [*docs_df.columns, "replaced"]
    assert [(row.text, row.replaced) for row in edge_case_rows] == [
        (text, []) for text in EDGE_CASE_TEXTS
    ]
    assert (
        pii_row == duplicate_row
        and pii_row.text == f"{long_text} {null_id_row.text[5:]} é" != pii_text
    )


def test_empty_input_returns_no_rows(spark):
    assert pseudonymise(create_docs_df(spark, []), KEY).collect() == []
