"""Rule-based detection of person names using capitalisation, suffixes and context.

A sequence of capitalised words contains a name if it has a title, a known given name next to
another word, or a Russian surname or patronymic next to a word that agrees with it. The surname
may come first.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

# Common given names by script and gender, used both to detect names and as replacement values.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """alice amanda ana anna barbara camille carmen catherine charlotte claire
        claudia elena elizabeth emily emma helen isabel jane jennifer jessica julia karen laura
        linda lucia margaret maria marie mary monika nancy olivia patricia petra sabine sarah sofia
        sophie susan ursula""".split(),
    (
        "latin",
        "male",
    ): """andreas andrew anthony antonio carlos charles christopher daniel david
        edward francisco george hans henry jacques james javier john jose joseph juan klaus louis
        manuel matthew michael miguel nicolas pablo paul pedro peter philippe pierre richard robert
        stefan thomas william wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): """анастасия анна валентина галина дарья екатерина елена ирина любовь
        людмила марина мария наталья ольга светлана татьяна юлия""".split(),
    (
        "cyrillic",
        "male",
    ): """александр алексей андрей виктор владимир дмитрий евгений иван игорь
        илья максим михаил никита николай олег павел сергей юрий""".split(),
}
# Titles that precede a name, mapped to the gender they imply, if any.
_GENDER_BY_TITLE = {
    **dict.fromkeys(["Mr", "Herr", "Sr"], "male"),
    **dict.fromkeys(["Mrs", "Ms", "Miss", "Frau", "Mme", "Sra"], "female"),
    **dict.fromkeys(["Dr", "Prof"]),
}
# Words that often start a sentence directly before a name but are not part of the name.
_SENTENCE_STARTERS = (
    """dear hello hi however no please so sorry thanks today well yes yesterday
    вчера господин госпожа здравствуйте когда потом привет сегодня спасибо""".split()
)

# Russian surname and patronymic suffixes. They mark gender and case, and are not replaced.
SURNAME_SUFFIX_PATTERN = (
    r"(?<=\w\w)(?:(?:[оеё]в|[иы]н)(?:[ауе]|ой|ым)?|[ое]в(?:ич[ауе]?|н[аыеу])|[сц]к(?:ий|ая|ой)"
    r"|[oe]v(?:a|ich|na)?|sk(?:y|aya))$"
)
CAPITALISED_WORD_PATTERN = r"\b[A-ZÀ-ÖØ-ÞА-ЯЁ](?:['’]?[^\W\d_])+(?<!['’]s)"

_GENDER_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
_ENDING = re.compile(SURNAME_SUFFIX_PATTERN)
_WORD = re.compile(CAPITALISED_WORD_PATTERN)
_SURNAME_PATTERN = re.compile(r"\w\w(?:(?:[оеё]в|[иы]н)а?|[сц]к(?:ий|ая))$")
_PATRONYMIC_PATTERN = re.compile(r"\w\w[ое]в(?:ич|на)$")
_NAME_SEQUENCE_PATTERN = re.compile(
    rf"(?:\b(?:{'|'.join(_GENDER_BY_TITLE)})\. |{CAPITALISED_WORD_PATTERN}(?: {{1,2}}|-))+{CAPITALISED_WORD_PATTERN}"
)
_INVERTED_NAME_PATTERN = re.compile(
    rf"({CAPITALISED_WORD_PATTERN}), (?=({CAPITALISED_WORD_PATTERN})\b(?! {CAPITALISED_WORD_PATTERN}))"
)
_CYRILLIC_PATTERN = re.compile("[а-яё]", re.IGNORECASE)
_NAME_TRIGGER_WORDS = {
    *_GENDER_BY_TITLE,
    *(form for name in _GENDER_BY_NAME for form in (name.title(), name.upper())),
}


class NamePart(NamedTuple):
    """One word of a name. `value` is the substring to replace; inflected forms share a `lemma`."""

    lemma: str
    kind: str
    value: str
    gender: str | None = None


def extract_name_parts(text: str) -> list[NamePart]:
    """Return the parts of every name that can be detected from the text alone."""
    if not _CYRILLIC_PATTERN.search(text) and _NAME_TRIGGER_WORDS.isdisjoint(
        _WORD.findall(text)
    ):
        return []
    inverted_parts = [
        part
        for surname, given_name in (
            map(lower, pair) for pair in _INVERTED_NAME_PATTERN.findall(text)
        )
        if given_name in _GENDER_BY_NAME
        and surname not in (*_GENDER_BY_NAME, *_SENTENCE_STARTERS)
        for part in (_make_surname_part(surname), _make_given_name_part(given_name))
    ]
    return [
        *inverted_parts,
        *(
            part
            for sequence in _NAME_SEQUENCE_PATTERN.findall(text)
            for part in _parse_name_sequence(sequence)
        ),
    ]


def find_name_occurrences(
    parts: Sequence[NamePart], text: str
) -> Iterator[tuple[re.Match, NamePart]]:
    """Yield `(match, part)` for each capitalised word that is a form of one of `parts`.

    If several parts share a lemma, the last one is used.
    """
    parts_by_lemma = {part.lemma: part for part in parts}
    for match in _WORD.finditer(text) if parts else ():
        word = lower(match[0])
        if part := parts_by_lemma.get(word) or parts_by_lemma.get(
            _ENDING.sub("~", word)
        ):
            yield match, part


def get_candidate_names(name: str, gender: str | None) -> list[str]:
    """Return the known given names with the same script and gender as `name`.

    If the gender is unknown, it is inferred from the name's suffix.
    """
    script = "cyrillic" if _CYRILLIC_PATTERN.search(name) else "latin"
    return GIVEN_NAMES[
        script, _GENDER_BY_NAME.get(name) or gender or _infer_gender_from_suffix(name)
    ]


def lower(value: str) -> str:
    """Lowercase a string character by character, preserving its length."""
    return "".join(char.lower()[0] for char in value)


def _parse_name_sequence(sequence: str) -> list[NamePart]:
    words = [
        word
        for word in _WORD.findall(sequence)
        if lower(word) not in _SENTENCE_STARTERS
    ]
    if russian_parts := _extract_russian_name_parts(list(map(lower, words))):
        return russian_parts
    candidates = words[
        next(
            (i for i, word in enumerate(words[:-1]) if word in _NAME_TRIGGER_WORDS),
            len(words),
        ) :
    ]
    gender = next(filter(None, map(_GENDER_BY_TITLE.get, candidates)), None)
    names = [lower(word) for word in candidates if word not in _GENDER_BY_TITLE]
    if sequence.isupper():
        # All-caps text gives no signal for where a name ends, so assume a single surname.
        names = names[: len(list(takewhile(_GENDER_BY_NAME.get, names))) + 1]
    is_hyphenated = (
        bool(names) and f"{names[0]}-" in lower(sequence) and len(names) == 2
    )
    return [
        (
            _make_given_name_part(name, gender)
            if name in _GENDER_BY_NAME
            or (i == 0 and len(names) > 1 and not is_hyphenated)
            else _make_surname_part(name)
        )
        for i, name in enumerate(names)
    ]


def _extract_russian_name_parts(words: list[str]) -> list[NamePart]:
    """Extract given name and patronymic pairs, and surnames with an adjacent given name."""
    parts = {}
    for i, word in enumerate(words):
        if i and _PATRONYMIC_PATTERN.search(word):
            given_part = _make_given_name_part(
                words[i - 1], _infer_gender_from_suffix(word)
            )
            parts |= {i - 1: given_part, i: _make_surname_part(word)}
    for i, word in enumerate(words):
        if i in parts or word in _GENDER_BY_NAME or not _SURNAME_PATTERN.search(word):
            continue
        gender = _infer_gender_from_suffix(word)
        prev_word = words[i - 1] if i else ""
        if i - 1 in parts or i + 1 in parts:
            parts[i] = _make_surname_part(word)
        elif (
            prev_word
            and _GENDER_BY_NAME.get(prev_word, _infer_gender_from_suffix(prev_word))
            == gender
        ):
            parts |= {
                i - 1: _make_given_name_part(prev_word, gender),
                i: _make_surname_part(word),
            }
        elif i + 1 < len(words):
            parts |= {
                i: _make_surname_part(word),
                i + 1: _make_given_name_part(words[i + 1], gender),
            }
    known_given_parts = [
        _make_given_name_part(word) for word in words if word in _GENDER_BY_NAME
    ]
    return [*parts.values(), *known_given_parts] if parts else []


def _make_given_name_part(word: str, gender: str | None = None) -> NamePart:
    return NamePart(word, "given_name", word, gender)


def _make_surname_part(word: str) -> NamePart:
    return NamePart(_ENDING.sub("~", word), "surname", _ENDING.sub("", word))


def _infer_gender_from_suffix(word: str) -> str:
    return "female" if word.endswith(("a", "e", "а", "я")) else "male"
