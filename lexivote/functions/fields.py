"""Column expressions for parsing the fields of a CSV line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
)

# A CSV field, either quoted (with inner quotes doubled) or unquoted. Possessive quantifiers prevent
# backtracking, so matching takes linear time and cannot overflow the stack on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def is_csv_record(line: Column) -> Column:
    """Return whether the entire line consists of well-formed CSV fields."""
    return line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def csv_field(line: Column, index: int) -> Column:
    """Extract and unquote field ``index`` (zero-based) of a well-formed line; empty if missing."""
    raw_field = regexp_extract(line, rf"\A(?:{_FIELD},){{{index}}}({_FIELD})", 1)
    return replace(regexp_replace(raw_field, r'\A"|"\z', ""), lit('""'), lit('"'))


def naive_csv_field(line: Column, index: int) -> Column:
    """Split on every comma and return field ``index`` with quotes removed; null if missing."""
    return replace(get(split(line, ",", index + 2), index), lit('"'), lit(""))
