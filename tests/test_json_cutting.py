"""Tests that custom values and quarantined leads keep their raw JSON. All JSON is synthetic."""

from random import Random

from leadmill.functions.json_cutting import json_array_elements, get_json_member
from leadmill.runtime import create_metadata_df
from leadmill.sources.pages import extract_page_problems, parse_pages
from tests.support import collect_sorted_rows

SCALARS = ["1e3", "-0", "null", '""', r'"a\\"', r'"\",]}"', '"[{:я🙂 "', "[]", "{ }"]


def random_json(rng: Random, depth: int) -> str:
    if not depth:
        return rng.choice(SCALARS)
    parts = [random_json(rng, depth - 1), *rng.choices(SCALARS, k=rng.randrange(3))]
    rng.shuffle(parts)
    if rng.random() < 0.5:
        return "[" + " ,\n".join(parts) + "]"
    return "{ " + ",".join(f'"k" : {part}' for part in parts) + "}"


def parse_json_lists(spark, *lead_lists: str):
    bodies = [
        f'{{"_embedded": {{"leads": [1], "leads": [{leads}]}}}}' for leads in lead_lists
    ]
    rows = [(page_id, "msc", 200, body) for page_id, body in enumerate(bodies)]
    schema = "page_id bigint, source string, http_status int, body string"
    return parse_pages(create_metadata_df(spark, rows, schema))


def test_extracts_elements_and_members_verbatim_at_any_depth(spark):
    rng = Random(0)
    element_lists = [
        [random_json(rng, rng.randrange(40)) for _ in range(n % 5)] for n in range(200)
    ]
    array_texts = [f"[ {' , '.join(elements)}\t]" for elements in element_lists]
    rows = [
        (rf' {{"a": 1, "b": {{"a": 2}}, "a" :{text}, "aa": 3}} ',)
        for text in array_texts
    ]
    member_expr = get_json_member("json", "a")
    extracted_df = create_metadata_df(spark, rows, "json string").selectExpr(
        member_expr, json_array_elements(member_expr)
    )
    assert list(map(tuple, extracted_df.collect())) == list(
        zip(array_texts, element_lists, strict=True)
    )


def test_extraction_returns_null_for_missing_member_or_wrong_json_type(spark):
    rows = [(None,), ("5",), ('"[1, {\\"a\\": 2}]"',), ('[{"a": 1}]',), ("{}",)]
    json_df = create_metadata_df(spark, rows, "json string")
    extracted_rows = json_df.selectExpr(
        get_json_member("json", "a"), json_array_elements("json")
    ).collect()
    assert list(map(tuple, extracted_rows)) == [(None, None)] * 3 + [
        (None, ['{"a": 1}']),
        (None, None),
    ]


def test_preserves_value_literals_and_uses_last_duplicate_key(spark):
    nested_json = "[" * 300 + '1e3,{"b":1.50,"a":-0}' + "]" * 300
    cases = {
        f'"value": {nested_json.replace(",", " , ")}': nested_json,
        '"value":1.50,"value":"last"': '"last"',
        '"value":[1.0],"value":2.50': "2.50",
        '"value":"first","value" : 1E+3': "1E+3",
        r'"valu\u0065":5.0': "5.0",
        r'"value":"\u00005.0"': r'"\u00005.0"',
        '"value_as_written":"7","value":8': "8",
        '"enum_id":1': None,
    }
    leads = [
        f'{{"id":1,"custom_fields_values":[7,{{"values":[{{{item}}}]}}]}}'
        for item in cases
    ]
    value_expr = "custom_fields_values[1].vals[0].value_json"
    values_df = parse_json_lists(spark, *leads).selectExpr("page_id", value_expr)
    assert collect_sorted_rows(values_df) == list(enumerate(cases.values()))


def test_quarantine_preserves_raw_lead_json(spark):
    bad_price_lead = '{"price": "?",\n "id" : 2, "custom_fields_values": [{"values": [{"value": 1.50}]}]}'
    malformed_json = '{"id": 3, "value": 01.5}'
    problems_df = extract_page_problems(
        parse_json_lists(
            spark, f'{{"id": 1}}, {bad_price_lead} ,[ 1.0 ],null', malformed_json
        )
    )
    *lead_problems, (page_id, pos, problem, raw) = collect_sorted_rows(
        problems_df, "page_id", "pos", "problem", "raw"
    )
    assert lead_problems == [
        (0, 1, "bad_price", bad_price_lead),
        (0, 2, "not_object", "[ 1.0 ]"),
        (0, 3, "not_object", "null"),
    ]
    assert (page_id, pos, problem) == (1, -1, "bad_json") and malformed_json in raw
