"""Generate keyed surrogates that preserve type, script and format and have valid check digits.

A *generator* builds a surrogate from a sequence of choices, so a format's domain size is the
product of the option counts. Successive attempts for one value follow a keyed permutation of that
domain. The format grows by a character only once the domain is exhausted.
"""

import hmac
import string
import unicodedata
from collections.abc import Callable, Sequence
from itertools import count
from math import gcd
from random import Random

from leadmill.llm.entities import iban_remainder, luhn_remainder
from leadmill.llm.names import get_candidate_names

# Each character is replaced with one from the same alphabet, which keeps words pronounceable.
_ALPHABETS = (
    string.digits,
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
)
_HEX_DIGITS = "0123456789abcdef"
# No corpus can exhaust a domain this large, so further choices need not be part of the permutation.
_LARGE_DOMAIN_SIZE = 1 << 128

ChoiceFn = Callable[[Sequence], object]


def generate_surrogate(
    key: str, kind: str, value: str, attempt: int = 0, gender: str | None = None
) -> str:
    """Return a keyed surrogate for `value`, with a different result for each attempt.

    Known given names are instead permuted among themselves, regardless of `attempt`.
    """
    if kind == "given_name" and value in (names := get_candidate_names(value, gender)):
        shuffled_names = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        return shuffled_names[shuffled_names.index(value) - 1]

    rng = Random(hmac.digest(key.encode(), f"{kind} {value}".encode(), "sha256"))
    for n_extra in count():

        def generate(choose: ChoiceFn) -> str:
            if kind == "given_name":
                return _generate_given_name(
                    get_candidate_names(value, gender), n_extra, choose
                )
            padding = _randomize_chars(
                next(filter(str.isalnum, value), "0") * n_extra, choose
            )
            return padding + _GENERATORS_BY_KIND.get(kind, _randomize_chars)(
                value, choose
            )

        _, domain_size = _generate_from_index(generate, 0, rng)
        if attempt < domain_size:
            stride = next(
                n for n in count(rng.randrange(domain_size)) if gcd(n, domain_size) == 1
            )
            return _generate_from_index(
                generate,
                (rng.randrange(domain_size) + attempt * stride) % domain_size,
                rng,
            )[0]
        attempt -= domain_size


def _generate_from_index(
    generate: Callable[[ChoiceFn], str], index: int, rng: Random
) -> tuple[str, int]:
    """Decode `index` as mixed-radix choices, and return the generated value and the domain size."""
    domain_size = 1

    def choose(options: Sequence):
        nonlocal index, domain_size
        if domain_size >= _LARGE_DOMAIN_SIZE:
            return rng.choice(options)
        domain_size *= len(options)
        index, digit = divmod(index, len(options))
        return options[digit]

    return generate(choose), domain_size


def _generate_given_name(names: list[str], n_prefixes: int, choose: ChoiceFn) -> str:
    """Pick a known name, or join `n_prefixes` name prefixes to another name's gendered suffix."""
    prefix = "".join(choose(names)[:3] for _ in range(n_prefixes))
    return prefix + choose(names)[-4:] if n_prefixes else choose(names)


def _randomize_chars(value: str, choose: ChoiceFn) -> str:
    """Randomize letters and digits, preserving script, character class, case and punctuation."""
    return "".join(choose(_get_same_class_chars(char)) for char in value)


def _get_same_class_chars(char: str) -> str:
    if not char.isalnum() or char in "ъь":
        return char
    base_char = unicodedata.normalize("NFD", char)[0].lower()
    for alphabet in _ALPHABETS:
        if base_char in alphabet:
            return alphabet.upper() if char.isupper() else alphabet
    block_chars = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    return "".join(
        candidate
        for candidate in block_chars
        if _get_char_class(candidate) == _get_char_class(char)
    )


def _get_char_class(char: str) -> tuple[str, str]:
    """Return the character's Unicode category and script."""
    return unicodedata.category(char), unicodedata.name(char, "").partition(" ")[0]


def _generate_hex(value: str, choose: ChoiceFn) -> str:
    return "".join(
        choose(_HEX_DIGITS) if char in _HEX_DIGITS else char for char in value
    )


def _generate_secret(value: str, choose: ChoiceFn) -> str:
    return (_generate_hex if set(value) <= set(_HEX_DIGITS) else _randomize_chars)(
        value, choose
    )


def _generate_email(value: str, choose: ChoiceFn) -> str:
    address, _, tld = value.rpartition(".")
    return f"{_randomize_chars(address, choose)}.{tld}"


def _generate_phone(value: str, choose: ChoiceFn) -> str:
    first_digit = value[0] if value[0] in "01" else choose("23456789")
    return first_digit + _randomize_chars(value[1:], choose)


def _generate_card_number(value: str, choose: ChoiceFn) -> str:
    payload = value[0] + _randomize_chars(value[1:-1], choose)
    return f"{payload}{-luhn_remainder(payload + '0') % 10}"


def _generate_iban(value: str, choose: ChoiceFn) -> str:
    country = value[:2]
    account = _randomize_chars(value[4:], choose)
    return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"


def _generate_ipv4(value: str, choose: ChoiceFn) -> str:
    octets_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
    return ".".join(
        str(choose(octets_by_width[len(octet)])) for octet in value.split(".")
    )


_GENERATORS_BY_KIND = {
    "card": _generate_card_number,
    "email": _generate_email,
    "iban": _generate_iban,
    "ipv4": _generate_ipv4,
    "ipv6": _generate_hex,
    "phone": _generate_phone,
    "secret": _generate_secret,
}
