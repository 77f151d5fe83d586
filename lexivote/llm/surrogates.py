"""Spark expressions that generate keyed, format-preserving surrogates for PII mentions."""

from __future__ import annotations

import hmac
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    split,
    substr,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from lexivote.llm.names import GIVEN_NAMES
from lexivote.llm.rows import case_when

# A surrogate grows by one character after this many consecutive collisions, so the space of
# candidates is never exhausted.
_ATTEMPTS_PER_LENGTH = 6


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Replacement alphabet for each character class. Vowels map to vowels to keep names pronounceable.
_ALPHABETS = (
    (r"\p{N}", string.digits),
    ("[A-Z]", string.ascii_uppercase),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрст"),
    ("[αεηιουωάέήίόύώ]", "αεηιο"),
    (r"\p{IsGreek}", "βγδκλμνπρτ"),
    (r"\p{IsHebrew}", _char_range("א", "ת")),
    (r"\p{IsArabic}", _char_range("ا", "غ")),
    (r"\p{IsDevanagari}", _char_range("क", "ह")),
    (r"\p{IsHiragana}", _char_range("あ", "ん")),
    (r"\p{IsKatakana}", _char_range("ア", "ン")),
    (r"\p{IsHan}", _char_range("一", "乿")),
    (r"\p{IsHangul}", _char_range("가", "걿")),
    (r"\p{L}", "bcdfghklmnprstvz"),
)
# Name suffixes that indicate gender.
_GENDERED_ENDING = r"(?<=\p{L}{2})(?:[oe]va?|sk[ia]|[ao]|[оеё]ва?|ина?|ский|ская|[ая]|[οόηήαά]ς|ο[υύ]|ة)\z"
MAILBOX_WORD = r"\p{L}++(?=[^@]*+@)"
# Digits that make a phone number or SSN invalid. Replacing any of them with 2 is always valid.
_INVALID_DIGIT_PATTERNS = {
    "phone": r"\A[01]|(?<=\A\d{3})[01](?=\d{6}\z)",
    "ssn": r"\A(?:9|0(?=00)|6(?=66))|(?<=\A\d{3})0(?=0)|0(?=000\z)",
}
_HEXADECIMAL = "0123456789ABCDEF"


def split_characters(text: Column) -> Column:
    """Split a string into an array of characters."""
    return split(text, "")


def interleave(left: Column, right: Column) -> Column:
    """Concatenate alternating elements of two string arrays, then the rest of the longer one."""
    return array_join(zip_with(left, right, lambda a, b: concat_ws("", a, b)), "")


def _hash_to_index(seed: Column, position: Column, n_choices: Column) -> Column:
    return pmod(xxhash64(seed, position), n_choices).cast("int")


def _randomize_characters(
    template: Column, seed: Column, attempt: Column, alphabet: Column | None = None
) -> Column:
    """Resample letters and digits from their class or from ``alphabet``. Keep other characters."""

    def replace_char(char: Column, position: Column) -> Column:
        class_alphabet = case_when(
            (char.rlike(pattern), lit(chars)) for pattern, chars in _ALPHABETS
        )
        choices = coalesce(
            when(char.rlike(r"\p{Alnum}"), alphabet), class_alphabet, char
        )
        return substr(
            choices, _hash_to_index(seed, position, length(choices)) + 1, lit(1)
        )

    padding = repeat(
        F.left(template, lit(1)), (attempt / _ATTEMPTS_PER_LENGTH).cast("int")
    )
    return array_join(
        transform(split_characters(concat(padding, template)), replace_char), ""
    )


def _randomize_keeping_suffix(
    suffix_pattern: str, value: Column, seed: Column, attempt: Column
) -> Column:
    stem = regexp_replace(value, suffix_pattern, "")
    return concat(
        _randomize_characters(stem, seed, attempt),
        regexp_extract(value, suffix_pattern, 0),
    )


def _draw_secret(value: Column, seed: Column, attempt: Column) -> Column:
    hex_alphabet = case_when(
        (value.rlike(rf"\A[{chars}]+\z"), lit(chars))
        for chars in (_HEXADECIMAL.lower(), _HEXADECIMAL)
    )
    return _randomize_characters(value, seed, attempt, hex_alphabet)


def _draw_ipv4(value: Column, seed: Column, attempt: Column) -> Column:
    """Generate valid octets of the original widths, or of any width after repeated collisions."""

    def draw_octet(octet: Column, position: Column) -> Column:
        width = when(attempt < _ATTEMPTS_PER_LENGTH, length(octet)).otherwise(0)
        low, high = (
            get(lit(bounds), width) for bounds in ([0, 1, 10, 100], [256, 10, 100, 255])
        )
        return (low + _hash_to_index(seed, position, high - low)).cast("string")

    return array_join(transform(split(value, r"\."), draw_octet), ".")


def _draw_ipv6(value: Column, seed: Column, attempt: Column) -> Column:
    """Keep the first group and randomize the rest, at full width after repeated collisions."""
    groups = substr(value, lit(5))
    widened = regexp_replace(groups, r"\p{XDigit}+", "0000")
    template = when(attempt < _ATTEMPTS_PER_LENGTH, groups).otherwise(widened)
    return concat(
        F.left(value, lit(4)),
        _randomize_characters(template, seed, lit(0), lit(_HEXADECIMAL)),
    )


def _draw_iban(value: Column, seed: Column) -> Column:
    """Keep the country code, randomize the bank and account, and recompute mod-97 check digits."""
    country = F.left(value, lit(2))
    bban = _randomize_characters(substr(value, lit(5)), seed, lit(0))

    def mod97_step(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        split_characters(concat(bban, country, lit("00"))), lit(0), mod97_step
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), bban)


def _draw_card_number(value: Column, seed: Column, attempt: Column) -> Column:
    """Keep the two-digit network prefix, randomize the account, and append a Luhn check digit."""
    account = _randomize_characters(substr(value, lit(4)), seed, attempt)
    digits = concat(F.left(value, lit(2)), account)

    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = translate(digit, string.digits, "0246813579")
        return when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = transform(split_characters(reverse(digits)), luhn_term)
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return concat(digits, pmod(-total, lit(10)).cast("string"))


def draw_surrogate(key: str, kind: Column, value: Column, attempt: Column) -> Column:
    """Generate a surrogate with the same entity type, script and format as ``value``.

    It can only be linked to the original with ``key``. Email addresses keep their top-level domain
    and names keep any gendered suffix. Generated numbers are valid for their type.
    """
    seed = sha2(concat_ws("\0", lit(key), kind, value, attempt.cast("string")), 256)
    randomized = _randomize_characters(value, seed, attempt)
    by_kind = {
        "email": _randomize_keeping_suffix(r"\.\p{L}+\z", value, seed, attempt),
        "person": _randomize_keeping_suffix(_GENDERED_ENDING, value, seed, attempt),
        "secret": _draw_secret(value, seed, attempt),
        "ip": _draw_ipv4(value, seed, attempt),
        "ipv6": _draw_ipv6(value, seed, attempt),
        "mac": _randomize_characters(value, seed, lit(0), lit(_HEXADECIMAL)),
        "card": _draw_card_number(value, seed, attempt),
        "iban": _draw_iban(value, seed),
        **{
            name: regexp_replace(randomized, pattern, "2")
            for name, pattern in _INVALID_DIGIT_PATTERNS.items()
        },
    }
    return case_when((kind == name, surrogate) for name, surrogate in by_kind.items())


def build_given_name_mapping(key: str) -> dict[str, str]:
    """Map each given name to the next one of the same script and gender, in cyclic HMAC order."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        shuffled = [name.lower() for name in names]
        shuffled.sort(
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        mapping.update(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return mapping


def replace_mailbox_names(email: Column, replacements: Column) -> Column:
    """Replace words in a surrogate email's local part with ``replacements``, keyed by position."""

    def replace_words(address: Column) -> Column:
        words = regexp_extract_all(address, lit(MAILBOX_WORD), 0)
        replaced = transform(
            words, lambda word, i: coalesce(try_element_at(replacements, i), word)
        )
        return interleave(split(address, MAILBOX_WORD), replaced)

    # Wrap the large expression in an array so that it appears in the query plan only once.
    return transform(array(email), replace_words)[0]


def format_surrogate(
    kind: Column, prefix: Column, body: Column, surrogate: Column
) -> Column:
    """Replace a mention's body with ``surrogate``, preserving the original case and punctuation."""
    cased_chars = zip_with(
        split_characters(body),
        split_characters(surrogate),
        lambda old, new: when(old.rlike(r"\p{Lu}"), upper(new)).otherwise(new),
    )
    cased_surrogate = when(body.rlike("[A-Z]"), surrogate).otherwise(lower(surrogate))
    new_body = (
        when((kind == "person") & (body == upper(body)), upper(surrogate))
        .when(kind.isin("email", "person"), array_join(cased_chars, ""))
        .when(kind.isin("ip", "secret"), surrogate)
        .when(kind == "ipv6", cased_surrogate)
        .otherwise(
            interleave(split(body, r"\p{Alnum}"), split_characters(cased_surrogate))
        )
    )
    return concat(prefix, new_body)
