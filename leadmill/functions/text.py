"""Normalization of names, phone numbers and other free-text fields."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    when,
)

# Russian letters and their Latin transliterations. The hard and soft signs map to empty strings.
_RUSSIAN_LETTERS = "а,б,в,г,д,е,ё,ж,з,и,й,к,л,м,н,о,п,р,с,т,у,ф,х,ц,ч,ш,щ,ъ,ы,ь,э,ю,я"
_LATIN_EQUIVALENTS = (
    "a,b,v,g,d,e,e,zh,z,i,j,k,l,m,n,o,p,r,s,t,u,f,h,ts,ch,sh,sch,,y,,e,ju,ja"
)

_LOWERCASE_TRANSLITERATION = dict(
    zip(_RUSSIAN_LETTERS.split(","), _LATIN_EQUIVALENTS.split(","), strict=True)
)
_TRANSLITERATION = _LOWERCASE_TRANSLITERATION | {
    letter.upper(): latin.capitalize()
    for letter, latin in _LOWERCASE_TRANSLITERATION.items()
}


def latin_identifier(text: Column) -> Column:
    """Transliterate Russian text to an identifier: spaces become `_` and punctuation is removed."""
    single_char_map = {
        letter: latin for letter, latin in _TRANSLITERATION.items() if len(latin) == 1
    } | {" ": "_"}
    text = translate(text, "".join(single_char_map), "".join(single_char_map.values()))
    for letter, latin in _TRANSLITERATION.items():
        if letter not in single_char_map:
            text = replace(text, lit(letter), lit(latin))
    return regexp_replace(text, r"[^\p{L}\p{N}_]", "")


def add_collision_suffix(name: Column, rank: Column) -> Column:
    """Append `__2`, `__3`, ... to colliding names by rank, leaving the first unchanged."""
    return when(rank == 1, name).otherwise(concat(name, lit("__"), rank.cast("string")))


def make_names_unique(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Make column names unique, ignoring case, with the same suffixes as `add_collision_suffix`."""
    used_names = {name.lower() for name in taken} | {""}
    unique_names = []
    for name in names:
        candidate, rank = name, 1
        while candidate.lower() in used_names:
            rank += 1
            candidate = f"{name}__{rank}"
        used_names.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names


def blank_as_null(text: Column) -> Column:
    return nullif(text, lit(""))


def concat_tag_names(tags: Column) -> Column:
    """Join tag names with commas, preserving order. Null names become empty strings."""
    return coalesce(array_join(tags["name"], ", ", ""), lit(""))


def concat_link_ids(links: Column) -> Column:
    """Join link IDs with commas, preserving order. Null IDs become 0."""
    return coalesce(array_join(links["id"].cast("array<string>"), ",", "0"), lit(""))


def standard_phone(text: Column) -> Column:
    """Normalize a phone number to 11 digits starting with 7, returning null if it is invalid."""
    digits = regexp_replace(text, "[^0-9]", "")
    national_number = regexp_extract(digits, r"\A[78]?([0-9]{10})\z", 1)
    return concat(lit("7"), blank_as_null(national_number))


def escape_html(text: Column) -> Column:
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = replace(text, lit(character), lit(entity))
    return text
