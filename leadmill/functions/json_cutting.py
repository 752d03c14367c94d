"""Extract raw substrings from valid JSON at any nesting depth, preserving the original formatting.

A JSON parser would reformat numbers, reorder keys and strip whitespace. Instead, the text is split
into tokens that each end at a bracket or comma outside a string, and the nesting depth is tracked
to identify the commas of the top-level array or object.

These functions accept and return SQL expression strings. The expressions are deeply nested, so
building them with the Column API would cost about a second in JVM calls.
"""

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_WHITESPACE = r" \t\r\n"
# A single token can span entire arrays and objects up to this depth. This only reduces the token
# count; it does not limit the depth of the input.
_MAX_TOKEN_DEPTH = 8


def json_array_elements(json_expr: str) -> str:
    """Extract the raw JSON of each array element; null if the input is not an array."""
    return _split_top_level(json_expr, "[")


def get_json_member(json_expr: str, member_name: str) -> str:
    """Extract the raw JSON of an object member; null if missing. The last duplicate key wins."""
    key_expr = rf"regexp_substr(part, r'\A{_JSON_STRING_PATTERN}')"
    matches_expr = f"filter({_split_top_level(json_expr, '{')}, part -> cast(parse_json({key_expr}) as string) = '{member_name}')"
    value_expr = f"btrim(substr(part, length({key_expr}) + 1), '{_JSON_WHITESPACE}:')"
    return f"try_element_at(transform({matches_expr}, part -> {value_expr}), -1)"


def compact_json(json_expr: str) -> str:
    """Minify JSON by removing whitespace outside string literals."""
    return rf"regexp_replace({json_expr}, r'({_JSON_STRING_PATTERN})|\s++', '$1')"


def _split_top_level(json_expr: str, open_bracket: str) -> str:
    """Split an array or object that starts with `open_bracket` on its top-level commas."""
    is_opening_token = "(endswith(token, '[') or endswith(token, '{'))"
    split_indices_expr = f"""aggregate(
        tokens,
        named_struct('depth', 0, 'seen', 0, 'cuts', cast(array() as array<int>)),
        (scan, token) -> named_struct(
            'depth', scan.depth + if({is_opening_token}, 1, if(endswith(token, ','), 0, -1)),
            'seen', scan.seen + 1,
            'cuts', if(scan.depth = 1 and not {is_opening_token}, scan.cuts || array(scan.seen + 1), scan.cuts)
        ),
        scan -> scan.cuts
    )"""
    part_expr = _bind_once(
        "joined",
        "array_join(slice(tokens, previous + 1, cut - previous), '')",
        f"btrim(substr(joined, 1, length(joined) - 1), '{_JSON_WHITESPACE}')",
    )
    parts_expr = (
        f"zip_with(array_prepend(cuts, 1), cuts, (previous, cut) -> {part_expr})"
    )
    non_empty_parts_expr = _bind_once(
        "cuts", split_indices_expr, f"filter({parts_expr}, piece -> piece != '')"
    )
    split_expr = _bind_once(
        "tokens",
        f"regexp_extract_all(whole, r'{_build_token_pattern()}', 0)",
        non_empty_parts_expr,
    )
    is_expected_type = (
        f"startswith(btrim(whole, '{_JSON_WHITESPACE}'), '{open_bracket}')"
    )
    return _bind_once("whole", json_expr, f"if({is_expected_type}, {split_expr}, null)")


def _build_token_pattern() -> str:
    nested_pattern = rf'(?:[^"\[\]{{}}]++|{_JSON_STRING_PATTERN})*+'
    for _ in range(_MAX_TOKEN_DEPTH - 1):
        nested_pattern = (
            rf'(?:[^"\[\]{{}}]++|{_JSON_STRING_PATTERN}|[\[{{]{nested_pattern}[\]}}])*+'
        )
    return rf'\A\s*+[\[{{]|(?:[^"\[\]{{}},]++|{_JSON_STRING_PATTERN}|[\[{{]{nested_pattern}[\]}}])*+[\[\]{{}},]'


def _bind_once(var_name: str, value_expr: str, body_expr: str) -> str:
    """Bind `value_expr` to `var_name` in `body_expr` so that it is evaluated only once."""
    return f"transform(array({value_expr}), {var_name} -> {body_expr})[0]"
