"""Tests for PII pseudonymization. All names, addresses, numbers and credentials are synthetic."""

import ipaddress
import re
from statistics import mean

import pyarrow.parquet as pq
import pytest

from leadmill.llm.entities import find_mentions, iban_remainder, luhn_remainder
from leadmill.llm.jobs import pseudonymized_documents
from leadmill.llm.look_alikes import generate_surrogate
from leadmill.llm.names import GIVEN_NAMES
from leadmill.llm.surrogates import assign_surrogates, replace_personal_data
from leadmill.runtime import create_metadata_df
from tests.llm.support import make_corpus, make_unique_text, check_and_collect_texts
from tests.support import collect_sorted_rows

SECRET_KEY = "made-up key"


def apply_surrogates(spark, *texts, key=SECRET_KEY) -> list[str]:
    docs = replace_personal_data(make_corpus(spark, list(enumerate(texts))), key)
    return [text for _, text in check_and_collect_texts(docs)]


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "Write to Ann.Lee+x@Mail.example.org.",
            [("email", "ann.lee+x@mail.example.org")],
        ),
        ("+1 (974) 555-3436, or 974-555-3436", [("phone", "9745553436")] * 2),
        ("+7 916 555-01-23 или 8 (916) 555-01-23", [("phone", "9165550123")] * 2),
        ("+44 20 7946 0958", [("phone", "2079460958")]),
        (
            "4111 1111 1111 1111 and 10.0.0.7.",
            [("card", "4" + "1" * 15), ("ipv4", "10.0.0.7")],
        ),
        ("2001:DB8::7 078-05-1120", [("ipv6", "2001:db8::7"), ("ssn", "078051120")]),
        ("DE89 3704 0044 0532 0130 00", [("iban", "de89370400440532013000")]),
        ('password = "Open-Sesame"', [("secret", "Open-Sesame")]),
        ("AKIA" + "X" * 16, [("secret", "X" * 16)]),
        ("Then Dr. O'Hara's cat", [("surname", "o'hara")]),
        (
            "8 916 555-01-23, 89165550123, тел. 9165550123",
            [("phone", "9165550123")] * 3,
        ),
        ("-----BEGIN RSA PRIVATE KEY-----\nAb+1\nc==\n-----END", [("secret", "Ab1c")]),
        ("Smith, John. Hello, Mary", [("surname", "smith"), ("given_name", "john")]),
        ("Петрова Ольга", [("surname", "петр"), ("given_name", "ольга")]),
        (
            "Сидоров Иван Петрович",
            [("surname", "сидор"), ("given_name", "иван"), ("surname", "петр")],
        ),
        (
            "Prof. Dr. Ida Vell Orn Ussel-Tay",
            [
                ("given_name", "ida"),
                *[("surname", s) for s in ("vell", "orn", "ussel", "tay")],
            ],
        ),
        (
            "Version 2.0, 1.2.3.4.5, 999.1.1.1, 12:30:45, 2024-01-15, 1700000000, New York",
            [],
        ),
        (
            "A token: something. Anna came at +5 degrees, std::vector, 0.1234567890123456",
            [],
        ),
    ],
)
def test_detects_pii_mentions(text, expected):
    assert [mention[:2] for mention in find_mentions(text)] == expected


def test_replaces_only_pii_in_sample_documents(spark, tables, sample_documents):
    pii_pattern = r"\S+@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b"
    pii_pattern += r"|\d+\.\d+\.\d+\.\d+|[0-9a-f]{40}|AKIA\w+"
    texts = {doc["doc_id"]: doc["text"] for doc in sample_documents}
    rows = pseudonymized_documents(spark, tables).collect()
    assert len(rows) == len(texts) and sum(row.n_replaced for row in rows) > 50
    for row in rows:
        originals = re.findall(pii_pattern, texts[row.doc_id])
        assert not any(original in row.text for original in originals)
        assert len(originals) == row.n_replaced
        assert re.sub(pii_pattern, "", row.text) == re.sub(
            pii_pattern, "", texts[row.doc_id]
        )


def test_entity_gets_same_surrogate_across_formats(spark):
    first_text, second_text = apply_surrogates(
        spark, "é +1 (974) 555-3436 a.b@host.org", "974.555.3436 A.B@HOST.ORG"
    )
    phone, email = second_text.split()
    area_code, exchange, line_number = phone.split(".")
    assert first_text == f"é +1 ({area_code}) {exchange}-{line_number} {email.lower()}"
    assert phone != "974.555.3436" and re.fullmatch(
        r"[A-Z]\.[A-Z]@(?!HOST)[A-Z]{4}\.ORG", email
    )


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    english, russian = apply_surrogates(
        spark,
        "Mary Quill met JOHN QUILL and Quill thanked Mary",
        "Ольга Зайцева и Иван Зайцев",
    )
    en_female_name, en_surname, _, en_male_name, *rest = english.split()
    assert (
        rest == [en_surname.upper(), "and", en_surname, "thanked", en_female_name]
        and en_surname != "Quill"
    )
    assert (
        en_female_name.lower() in set(GIVEN_NAMES["latin", "female"]) - {"mary"}
        and en_female_name.istitle()
    )
    assert (
        en_male_name.lower() in set(GIVEN_NAMES["latin", "male"]) - {"john"}
        and en_male_name.isupper()
    )
    ru_female_name, ru_female_surname, _, ru_male_name, ru_male_surname = (
        russian.split()
    )
    assert ru_female_name.lower() in GIVEN_NAMES["cyrillic", "female"]
    assert ru_male_name.lower() in GIVEN_NAMES["cyrillic", "male"]
    assert ru_female_surname == ru_male_surname + "а" and re.fullmatch(
        "(?!Зайц)[А-Я][а-я]{3}ев", ru_male_surname
    )


def test_name_and_phone_recall_on_crm_contacts(tables, record_property):
    contacts = pq.read_table(f"{tables}/crm_contacts.parquet").to_pylist()
    names = [contact["name"] for contact in contacts if contact["name"]]
    custom_fields = [
        field for contact in contacts for field in contact["custom_fields_values"] or []
    ]
    phone_value_lists = [
        field["vals"] or [] for field in custom_fields if field["field_code"] == "PHONE"
    ]
    raw_phones = [
        value["value_json"] for values in phone_value_lists for value in values
    ]
    phones = [text for text in raw_phones if text and sum(map(str.isdigit, text)) >= 7]
    recalls = (
        mean(len(find_mentions(name)) == len(name.split()) for name in names),
        mean(
            [mention.kind for mention in find_mentions(phone)] == ["phone"]
            for phone in phones
        ),
    )
    record_property("recalls", (len(names), len(phones), recalls))
    assert min(recalls) >= 0.9


def test_name_replacement_matches_regex_substitution(spark):
    texts = [
        "Mary Quill signed.",
        "Quill paid later. QUILL's",
        "Mrs. Gertrude Brown",
        "Gertrude!",
    ]
    texts += [
        "Сидоров Клим пришёл",
        "Скажи Сидорову",
        "Brown bread",
        *["a brown cow"] * 3,
    ]
    kind_by_word = {
        "Mary": "given_name",
        "Quill": "surname",
        "QUILL": "surname",
        "Сидор": "surname",
    }
    replacements = {
        word: generate_surrogate(SECRET_KEY, kind, word.lower())
        for word, kind in kind_by_word.items()
    }
    for name, script, gender in (
        ("Gertrude", "latin", "female"),
        ("Клим", "cyrillic", "male"),
    ):
        replacements[name] = generate_surrogate(
            SECRET_KEY, "given_name", name.lower(), gender=gender
        )
        assert replacements[name] in GIVEN_NAMES[script, gender]

    def replace_match(match: re.Match) -> str:
        return (
            replacements[match[0]].upper()
            if match[0].isupper()
            else replacements[match[0]].capitalize()
        )

    expected = [re.sub("|".join(replacements), replace_match, text) for text in texts]
    expected[2] = expected[2].replace(
        "Brown", generate_surrogate(SECRET_KEY, "surname", "brown").capitalize()
    )
    assert apply_surrogates(spark, *texts) == expected


def test_surrogate_length_grows_only_after_format_is_exhausted():
    surrogates = [
        generate_surrogate(SECRET_KEY, "surname", "bo", attempt)
        for attempt in range(121)
    ]
    assert len(set(surrogates)) == 121 and list(map(len, surrogates)) == [2] * 120 + [3]


def test_surrogates_are_valid_values_of_their_type():
    for attempt in range(5):
        assert (
            luhn_remainder(
                generate_surrogate(SECRET_KEY, "card", "4111111111111111", attempt)
            )
            == 0
        )
        assert (
            iban_remainder(
                generate_surrogate(
                    SECRET_KEY, "iban", "de89370400440532013000", attempt
                )
            )
            == 1
        )
        assert ipaddress.ip_address(
            generate_surrogate(SECRET_KEY, "ipv4", "10.0.200.7", attempt)
        )
        assert ipaddress.ip_address(
            generate_surrogate(SECRET_KEY, "ipv6", "2001:db8::7", attempt)
        )
        assert re.fullmatch(
            r"[Ͱ-Ͽ]{3}@\w\.gr", generate_surrogate(SECRET_KEY, "email", "αβγ@x.gr")
        )
    for names in GIVEN_NAMES.values():
        assert sorted(
            generate_surrogate(SECRET_KEY, "given_name", name) for name in names
        ) == sorted(names)


def test_surrogates_stay_unique_and_disjoint_from_originals_when_format_is_exhausted(
    spark,
):
    values = [a + b for a in "bcdfghjklmnpqr" for b in "aeiouy"]
    entities_df = create_metadata_df(
        spark, [("surname", v) for v in values], "kind string, value string"
    )
    surrogates = dict(
        collect_sorted_rows(
            assign_surrogates(entities_df, SECRET_KEY), "value", "surrogate"
        )
    )
    assert sorted(surrogates) == values
    assert len({*surrogates.values(), *values}) == 2 * len(values)
    assert sum(
        len(surrogate) == 2 for surrogate in surrogates.values()
    ) == 20 * 6 - len(values)


def test_surrogates_are_deterministic_per_key(spark):
    text = "someone@example.com"
    assert (
        apply_surrogates(spark, text)
        == apply_surrogates(spark, text, "other@example.com")[:1]
    )
    result_without_key = apply_surrogates(spark, text, key=None)
    assert (
        apply_surrogates(spark, text)
        != result_without_key
        == apply_surrogates(spark, text, key=None)
    )


def test_handles_edge_case_rows(spark):
    filler = (
        f"{make_unique_text(0, 50_000)} {'x' * 50_000} {'7' * 50_000} {'Ab ' * 20_000}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "a@b.org"),
        (3, "a@b.org"),
        (3, "~"),
        (4, filler + "a@b.org"),
    ]
    actual = check_and_collect_texts(
        replace_personal_data(
            make_corpus(spark, [*rows, (None, "a@b.org")]), SECRET_KEY
        )
    )
    surrogate = actual[2][1]
    assert surrogate != "a@b.org"
    assert actual == [
        *rows[:2],
        (3, surrogate),
        (3, surrogate),
        (3, "~"),
        (4, filler + surrogate),
        (None, surrogate),
    ]


def test_handles_empty_corpus(spark):
    assert apply_surrogates(spark, key=None) == []
