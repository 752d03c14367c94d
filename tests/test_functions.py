"""Edge-case tests for column functions. All names and phone numbers are synthetic."""

from datetime import date
from decimal import Decimal
from functools import partial
from itertools import product

import pytest

from leadmill.functions.cell_types import TYPE_FLAGS, cell_class, find_common_type
from leadmill.functions.dates import exported_date, normalize_date_text
from leadmill.functions.json_values import get_json_field_strict
from leadmill.functions.money import (
    conversion_percent,
    exact_sum,
    plain_amount,
    plan_attainment,
)
from leadmill.functions.numbers import number_text, plain_number, truncate_number
from leadmill.functions.text import make_names_unique, latin_identifier, standard_phone
from tests.support import apply_column_function


def assert_function_results(
    spark, function, cases: dict, data_type: str = "string"
) -> None:
    assert (
        dict(
            zip(
                cases,
                apply_column_function(spark, function, cases, data_type),
                strict=True,
            )
        )
        == cases
    )


def test_exported_date_changes_at_local_midnight(spark):
    cases = {
        1704056399: date(2023, 12, 31),
        1704056400: date(2024, 1, 1),
        0: date(1970, 1, 1),
        -1: date(2011, 11, 11),
        253402289999: date(9999, 12, 31),
        253402290000: None,
        2**63 - 1: None,
        None: None,
    }
    assert_function_results(spark, exported_date, cases, "bigint")


def test_normalizes_only_fully_matching_valid_dates(spark):
    valid_dates = [
        "2024/02/03",
        "2024.02.03",
        "2024-02/03",
        "2024-02-03 10:00",
        "2024-02-03T23:59:59",
    ]
    unchanged_texts = [
        "2024.02.30",
        "03.02.2024",
        "2024.02-03",
        "2024-02-03 24:00",
        "2024/02/03\n",
        "5.0",
    ]
    cases = dict.fromkeys(valid_dates, "2024-02-03") | {
        text: text for text in unchanged_texts
    }
    assert_function_results(spark, normalize_date_text, cases)
    assert_function_results(
        spark, lambda text: normalize_date_text(normalize_date_text(text)), cases
    )


def test_plain_number_matches_decimal_formatting(spark):
    mantissas = [
        "0",
        "007",
        "120",
        "0.0",
        "5.",
        ".50",
        "12.340",
        "0.001",
        "1" * 45 + ".5",
    ]
    texts = [
        "".join(parts)
        for parts in product(["", "-", "+"], mantissas, ["", "e2", "E-3", "e+0"])
    ]

    def format_expected(text: str, truncate: bool) -> str:
        integer, _, fraction = f"{Decimal(text):f}".partition(".")
        digits = (
            integer if truncate else f"{integer}.{fraction.rstrip('0')}".rstrip(".")
        )
        return "0" if digits == "-0" else digits

    for truncate in (False, True):
        cases = {
            text: format_expected(text, truncate) for text in texts
        } | dict.fromkeys(["", "1,5", "1d", "."])
        assert_function_results(spark, partial(plain_number, whole=truncate), cases)


def test_number_formatting_and_truncation_match_exports(spark):
    assert_function_results(
        spark,
        number_text,
        {5.0: "5", 1.2e7: "12000000", 1e-5: "0.00001", None: None},
        "double",
    )
    assert_function_results(
        spark, truncate_number, {"1.9": 1, "-1.9": -1, "-0.5": 0, "1e19": None}
    )


def test_parses_only_plain_decimal_amounts(spark):
    invalid_amounts = ["1500,50", "900 руб", " 7", "7\n", "1.234", "1" * 13, "+5", ""]
    assert_function_results(
        spark,
        plain_amount,
        {"-40.5": Decimal("-40.5"), "0": 0} | dict.fromkeys(invalid_amounts),
    )


def test_conversion_is_floored_in_double_arithmetic(spark):
    cases = {(2, 3): 66.6, (3, 2): 150.0, (1, 0): 0.0, (23, 40): 57.4}
    assert_function_results(
        spark, lambda pair: conversion_percent(pair[0], pair[1]), cases, "array<bigint>"
    )


def test_attainment_requires_plan_only_for_nonzero_revenue(spark):
    cases = {
        (50.0, 200.0): 25.0,
        (0.0, None): 0.0,
        (50.0, 0.0): None,
        (50.0, None): None,
    }
    assert_function_results(
        spark, lambda pair: plan_attainment(pair[0], pair[1]), cases, "array<double>"
    )


def test_exact_sum_avoids_rounding_error_and_overflow(spark):
    assert apply_column_function(
        spark, exact_sum, [0.1, 0.2, -0.3, None], "double"
    ) == [0.0]
    assert apply_column_function(spark, exact_sum, [1e300, 1.0], "double") == [1e300]
    assert apply_column_function(spark, exact_sum, [4e-9] * 1000, "double") == [
        pytest.approx(4e-6)
    ]
    assert apply_column_function(spark, exact_sum, [None], "double") == [None]


def test_transliterates_names_to_latin_identifiers(spark):
    cases = {
        "Первичка/Вторичка": "PervichkaVtorichka",
        "Дата 1-ой консультации": "Data_1oj_konsultatsii",
        "Объявление ещё": "Objavlenie_esche",
        "ИТОГО ОПЛАЧЕНО": "ITOGO_OPLAChENO",
        "Café №2 🙂": "Café_2_",
    }
    assert_function_results(spark, latin_identifier, cases)


def test_suffixes_case_insensitive_duplicate_names_without_new_collisions():
    names = make_names_unique(["utm", "UTM", "utm__2", "Source", ""], taken=["source"])
    assert names == ["utm", "UTM__2", "utm__2__2", "Source__2", "__2"]


def test_normalizes_phone_numbers(spark):
    phone_variants = ["+7 (000) 111-22-33", "8 000 111 22 33", "0001112233"]
    cases = dict.fromkeys(phone_variants, "70001112233") | dict.fromkeys(
        ["10001112233", "111-22-33"]
    )
    assert_function_results(spark, standard_phone, cases)


def test_strict_json_extraction_returns_null_for_malformed_documents(spark):
    # Deliberately malformed synthetic JSON.
    malformed_json = [
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1},2',
        '{"a":1',
        "{'a':1}",
        '{"a":1,}',
        "",
        None,
    ]
    cases = {' {"a": 1}\n': 1, '{"a":1,"a":2}': 2} | dict.fromkeys(malformed_json)
    assert_function_results(
        spark, lambda text: get_json_field_strict(text, ".a", "int"), cases
    )


def test_infers_cell_types(spark):
    cells_by_type = {
        "Int64": ["12", "007"],
        "Float64": ["-5", " 1.5e3 ", "NaN", "-inf"],
        "Date": ["2024-13-45 or so"],
        "Boolean": ["tRuE"],
        "String": ["1d", "１２", "12\n", " "],
    }
    cases = {
        cell: TYPE_FLAGS[type_name]
        for type_name, cells in cells_by_type.items()
        for cell in cells
    }
    assert_function_results(spark, cell_class, cases | {"": 0})


def test_common_type_widens_numbers_and_falls_back_to_string():
    assert find_common_type(["Date", "Date"]) == "Date"
    assert find_common_type(["Int64", "Float64"]) == "Float64"
    assert find_common_type(["Int64", "Date"]) == "String"
