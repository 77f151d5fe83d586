"""Regex patterns and Spark expressions for detecting personally identifiable information (PII).

A mention consists of a prefix (*lead*), such as a country code or ``token = "``, and an identifying
*body*. Bodies that differ only in case or punctuation normalize to the same *value*. Each word of a
person's name is a separate mention.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    upper,
)

from lexivote.llm import names
from lexivote.llm.rows import case_when

# IBAN length by country code.
IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "CZ": 24,
    "DE": 22,
    "DK": 18,
    "ES": 24,
    "FI": 18,
    "FR": 27,
    "GB": 22,
    "GR": 27,
    "IE": 22,
    "IT": 27,
    "LU": 20,
    "NL": 18,
    "NO": 15,
    "PL": 28,
    "PT": 25,
    "SE": 24,
}

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_GROUP = r"(?::\p{XDigit}{1,4}+)"
_IBAN_PATTERN = "|".join(
    f"{code}(?: ?[A-Z0-9]){{{n - 2}}}" for code, n in IBAN_LENGTHS.items()
)
_NATIONAL_GROUPS = "|".join(rf"(?:{sep}\d{{2,8}}){{1,4}}" for sep in (" ", r"\.", "-"))


def _extract_digits(body: Column) -> Column:
    return regexp_replace(body, r"\D", "")


def _normalize_alphanumeric(body: Column) -> Column:
    return upper(regexp_replace(body, r"\P{Alnum}", ""))


@dataclass(frozen=True)
class EntityKind:
    """A PII entity type. All patterns have bounded backtracking, so scans take linear time."""

    name: str
    body: str
    lead: str = ""
    value: Callable[[Column], Column] = lambda body: body

    @property
    def pattern(self) -> str:
        """The regex for a full mention: the lead followed by the body."""
        return f"(?:{self.lead})(?:{self.body})"


# Order matters: if two kinds match at the same offset, the one listed first takes precedence.
ENTITY_KINDS = (
    EntityKind(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
        value=lower,
    ),
    EntityKind(
        "secret",
        r"[A-Za-z0-9][A-Za-z0-9_+/-]{7,}+",
        lead=r"(?i:token|secret|password|passwd|(?:api|access|secret)[_-]?key)"
        r"""["']? ?(?:[:=] ?["']|=|[:=] (?=[A-Za-z_-]{0,64}+\d))"""
        r"|(?:AKIA|gh[opsu]_|sk-|xox[bp]-)(?=[\w-]{16})",
    ),
    EntityKind(
        "secret",
        r"\w[\w+/~-]{7,}+(?:\.[\w+/~-]++){0,4}",
        lead=r"(?i:bearer) (?=[\w.+/~-]{20}|[A-Za-z._-]{0,20}+\d)|eyJ(?=[\w-]{8,}+\.eyJ)",
    ),
    EntityKind("ip", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    # Match only public, private and link-local addresses to avoid false positives in source code.
    EntityKind(
        "ipv6",
        r"(?i:[23]\p{XDigit}{3}|f[cd]\p{XDigit}{2}|fe80)"
        rf"(?:{_HEX_GROUP}{{7}}|{_HEX_GROUP}{{0,5}}:{_HEX_GROUP}{{1,6}})",
        value=upper,
    ),
    EntityKind(
        "mac",
        r"\p{XDigit}{2}(?:(?::\p{XDigit}{2}){5}|(?:-\p{XDigit}{2}){5})",
        value=_normalize_alphanumeric,
    ),
    # Check digits are not validated, because a mistyped number still leaks most of a real one.
    EntityKind(
        "iban", rf"(?=[A-Z]{{2}}\d\d)(?:{_IBAN_PATTERN})", value=_normalize_alphanumeric
    ),
    # Require a card network prefix to avoid matching timestamps.
    EntityKind(
        "card",
        r"(?=[3-6]|2[2-7])(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
        value=_extract_digits,
    ),
    EntityKind("ssn", r"\d{3}-\d\d-\d{4}", value=_extract_digits),
    EntityKind(
        "phone",
        r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
        lead=r"(?:\+\d{1,3}[ .-]?)?",
        value=_extract_digits,
    ),
    EntityKind(
        "phone",
        r"\d(?:[ .-]?\d){6,11}",
        lead=r"\+(?:\d{1,3}[ .-]|[17]|\d\d)",
        value=_extract_digits,
    ),
    EntityKind(
        "phone",
        rf"(?=(?:[ .-]?\d){{9,10}}+(?![ .-]?\d))[1-9]\d{{0,4}}(?:{_NATIONAL_GROUPS})",
        lead=r"(?<!\d[ .-])0",
        value=_extract_digits,
    ),
)
_PERSON_KIND = EntityKind("person", ".+", value=lower)
PATTERN = (
    f"{names.BEFORE}(?:{'|'.join(kind.pattern for kind in ENTITY_KINDS)}){names.AFTER}"
)


def pattern_with_names(doc_names: Column) -> Column:
    """Return ``PATTERN``, extended to match the document's person names unless they are null."""
    return concat_ws("|", lit(PATTERN), names.build_name_pattern(doc_names))


def parse_mention(mention: Column) -> Column:
    """Parse a :func:`pattern_with_names` match into a ``(kind, lead, body, value)`` struct."""

    def build_case(kind: EntityKind) -> tuple[Column, Column]:
        regex = rf"\A({kind.lead})({kind.body})\z"
        lead, body = (regexp_extract(mention, regex, group) for group in (1, 2))
        fields = {
            "kind": lit(kind.name),
            "lead": lead,
            "body": body,
            "value": kind.value(body),
        }
        return mention.rlike(regex), struct(
            *(col.alias(name) for name, col in fields.items())
        )

    return case_when(map(build_case, (*ENTITY_KINDS, _PERSON_KIND)))
