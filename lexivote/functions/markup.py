"""Parsing of dump lines of the form ``<doc id="ID" url="URL" title="TITLE">BODY</doc>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import instr, length, lit, position, when

# Delimiters of the dump format. They are case-sensitive and may appear anywhere in a line.
ID_START = 'id="'
ID_END = '" url='
BODY_START = '">'
CLOSING_TAG = "</doc>"
# A line missing either substring is treated as a non-page line rather than a malformed page.
PAGE_HINTS = ("id", "url=")

PAGE = "page"
MALFORMED = "malformed"
NOT_PAGE = "not_page"


def _id_bounds(line: Column) -> tuple[Column, Column]:
    start = instr(line, ID_START) + len(ID_START)
    return start, position(lit(ID_END), line, start)


def looks_like_page(line: Column) -> Column:
    """Return whether the line looks like a page record, even a malformed one."""
    id_hint, url_hint = PAGE_HINTS
    return line.contains(id_hint) & line.contains(url_hint)


def is_page(line: Column) -> Column:
    """Return whether the line has all the delimiters needed to parse an id and a body."""
    _, id_end = _id_bounds(line)
    return line.contains(ID_START) & line.contains(BODY_START) & (id_end > 0)


def line_kind(line: Column) -> Column:
    """Classify a line as ``page``, ``malformed`` (page-like but unparseable) or ``not_page``."""
    return (
        when(is_page(line), PAGE)
        .when(looks_like_page(line), MALFORMED)
        .otherwise(NOT_PAGE)
    )


def page_id(line: Column) -> Column:
    """Extract the id of a page line verbatim. The id may be empty."""
    start, end = _id_bounds(line)
    return line.substr(start, end - start)


def page_body(line: Column) -> Column:
    """Extract the page body, always dropping the last ``len(CLOSING_TAG)`` characters."""
    start = instr(line, BODY_START) + len(BODY_START)
    return line.substr(start, length(line) - len(CLOSING_TAG) - start + 1)
