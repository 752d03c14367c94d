"""Detect personally identifiable information (PII) in text."""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from leadmill.llm.names import (
    NamePart,
    lower,
    extract_name_parts,
    find_name_occurrences,
)


class Mention(NamedTuple):
    """A PII entity of type `kind`. `slots` holds its character offsets, excluding formatting."""

    kind: str
    value: str
    slots: list[int]
    gender: str | None = None
    lemma: str | None = None


class _Detector(NamedTuple):
    """A regex detector. The entity is the characters in `pattern`'s `value` group that match `keep`."""

    kind: str
    pattern: str
    keep: str = "."
    accept: Callable[[str], bool] = bool


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_ip_address(value: str) -> bool:
    try:
        return bool(ipaddress.ip_address(value)) and any(map(str.isdigit, value))
    except ValueError:
        return False


# When two matches overlap, the earlier detector takes precedence.
_DETECTORS = (
    _Detector(
        "email", r"(?<![\w.%+-])(?P<value>[\w.%+-]++@(?:[\w-]++\.)+[^\W\d_]{2,})"
    ),
    _Detector(
        "secret",
        r"\b(?:AKIA|ASIA|gh[opsu]_|sk-|xox[abp]-)(?P<value>[A-Za-z0-9_-]{16,})",
    ),
    _Detector(
        "secret",
        r"""(?i:token|secret|passw(?:or)?d|api[_-]?key)["']? ?[:=] ?["']?"""
        r"""(?P<value>(?<=["'])[^\s"']{6,}|(?=[^\s"']{0,64}[0-9])[^\s"',;]{8,})""",
    ),
    _Detector(
        "iban",
        r"\b(?P<value>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        r"\w",
        lambda value: iban_remainder(value) == 1,
    ),
    _Detector(
        "card",
        r"(?<![\w+])(?<![0-9][.,])(?P<value>[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}"
        r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})\b",
        "[0-9]",
        lambda value: len(value) == 16 or luhn_remainder(value) == 0,
    ),
    _Detector(
        "ipv4",
        r"(?<!\w)(?<![0-9]\.)(?P<value>[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?!\w|\.[0-9])",
        accept=_is_ip_address,
    ),
    _Detector(
        "ipv6",
        r"(?<![\w:])(?P<value>[0-9A-Fa-f]{1,4}(?::{1,2}[0-9A-Fa-f]{1,4}){2,7})(?![\w:])",
        accept=_is_ip_address,
    ),
    _Detector(
        "ssn", r"(?<![\w-])(?P<value>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])", "[0-9]"
    ),
    # Treat the country code as formatting, so a number is the same entity with or without it.
    _Detector(
        "phone",
        r"(?<![\w+])(?:\+(?:[17]|[0-9]{2,3}?)|8(?=[ -]?\())[ .-]?"
        r"(?P<value>(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}?)"
        r"(?![.-]?[0-9]| [0-9]{2}\b)",
        "[0-9]",
        lambda value: 7 <= len(value) <= 12,
    ),
    _Detector(
        "phone",
        r"(?<![\w+-])(?P<value>(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4})(?!\w)",
        "[0-9]",
    ),
    _Detector(
        "phone",
        r"(?<![\w+-])(?<![0-9][.,])(?:[78７８][ -]?|(?=[0-9]{3}-[0-9]{2}-))"
        r"(?P<value>(?:(?<=[78７８])|(?<=[78７８][ -]))[0-9]{3}[ -]?[0-9]{3}(?:[ -]?[0-9]{2}){2}"
        r"|[0-9]{3}-[0-9]{2}-[0-9]{2})(?![\w-]|[.,][0-9])",
        "[0-9]",
    ),
    _Detector(
        "phone", r"(?i:phone|\btel|\bтел(?:ефон)?)[.:\s]{1,3}(?P<value>[0-9]{7,12})\b"
    ),
)
_PRIVATE_KEY_PATTERN = re.compile(
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----((?:\s+[+/]*[A-Za-z0-9][\w+/=]*)++)"
)
# The detectors can only match on lines that match this pattern.
_PII_PREFILTER_PATTERN = re.compile(r"[0-9@=:_]|AKIA|ASIA|sk-|xox")


def find_mentions(text: str, known_names: Sequence[NamePart] = ()) -> list[Mention]:
    """Return the non-overlapping PII mentions in `text`, ordered by position.

    Values other than secrets are lowercased, so case variants resolve to the same entity.
    `known_names` holds name parts found in other texts.
    """
    mentions, covered = [], bytearray(len(text))
    for start, end, mention in (
        *_find_private_keys(text),
        *_find_pattern_mentions(text),
        *_find_name_mentions(text, known_names),
    ):
        if not any(covered[start:end]):
            covered[start:end] = b"\1" * (end - start)
            mentions.append(mention)
    return sorted(mentions, key=lambda mention: mention.slots[0])


def _find_private_keys(text: str) -> Iterator[tuple[int, int, Mention]]:
    for match in _PRIVATE_KEY_PATTERN.finditer(text):
        positions = [pos for pos in range(*match.span(1)) if text[pos].isalnum()]
        yield *match.span(), Mention(
            "secret", "".join(text[pos] for pos in positions), positions
        )


def _find_pattern_mentions(text: str) -> Iterator[tuple[int, int, Mention]]:
    line_spans, end = [], 0
    while prefilter_match := _PII_PREFILTER_PATTERN.search(text, end):
        start = text.rfind("\n", 0, prefilter_match.start()) + 1
        end = text.find("\n", prefilter_match.start())
        line_spans.append((start, end := len(text) if end < 0 else end))
    for kind, pattern, char_pattern, is_valid in _DETECTORS if line_spans else ():
        for match in (
            m
            for line_span in line_spans
            for m in re.compile(pattern).finditer(text, *line_span)
        ):
            positions = [
                m.start()
                for m in re.compile(char_pattern).finditer(text, *match.span("value"))
            ]
            value = "".join(text[pos] for pos in positions)
            if is_valid(value):
                value = value if kind == "secret" else lower(value)
                yield *match.span(), Mention(kind, value, positions)


def _find_name_mentions(
    text: str, known_names: Sequence[NamePart]
) -> Iterator[tuple[int, int, Mention]]:
    for match, part in find_name_occurrences(
        [*known_names, *extract_name_parts(text)], text
    ):
        positions = list(range(match.start(), match.start() + len(part.value)))
        yield *match.span(), Mention(
            part.kind, part.value, positions, part.gender, part.lemma
        )
