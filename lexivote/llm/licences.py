"""Licence detection by sentence matching (German et al., 2010).

Each text is split into sentences, which are normalised and mapped to the ids of the known licence
sentences they contain. The resulting id sequence is matched against ordered rules. This
distinguishes licences that share most of their wording and ignores licences that are only
mentioned. It runs as a single pass of Spark expressions, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    contains,
    exists,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from lexivote.llm.licence_rules import (
    ADDITIONAL_GRANTS,
    GRANTING_PHRASES,
    HEADING,
    RULES,
    SENTENCES,
    UNLISTED,
    USAGE_CATEGORIES,
    LicenceRule,
)
from lexivote.llm.rows import case_when, temp_column_name

# Prefilter: every known or legal sentence contains one of these, so texts without any are skipped.
_CUES = (
    "licen copyright © reserved granted distribut released available published modify domain "
    "unencumbered subject warrant provided event advertising endorse misrepresented altered gnu "
    "later + original"
).split()
_SPDX_TAG = "spdx-license-identifier:"
_LICENCE_FIELD = r"""(?m)(?:^[ \t#*/;-]{0,20}+|["'])licen[cs]e["']? ?[:=]"""
# Treat an SPDX tag or a field such as "License: MIT" as a sentence even without a full stop, and
# split an SPDX expression into one tag per licence.
_DECLARATION_REPLACEMENTS = (
    (rf"{_SPDX_TAG}[^\n]*+", "\n\n$0\n\n"),
    (
        rf"(?:{_SPDX_TAG}|\G(?!\A))[^\n]{{1,200}}?[ )](?:and|or)(?=[ (])",
        f"$0\n\n{_SPDX_TAG}",
    ),
    (rf"{_LICENCE_FIELD}([^\n]*+)", "\n\nlicensed under $1\n\n"),
)
_SENTENCE_END = r"""(?<=[.!?])["')*/]{0,4}\s++(?!\d+\.\d)|\n[ \t\r#*/]*+\n"""
_NORMALISATION = (
    ("licenc", "licens"),
    ("©", " copyright "),
    (r"(?<=\d)\+", " or later"),
    (r"(?:\bversion|\bv\.?|(?<=gpl)v)\s{0,9}(?=\d)", " "),
    (r"(?<=\d)\.0\b|(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\d.]++", " "),
    (r" version (?=\d)", " "),
    (GRANTING_PHRASES, "$0 UNDER"),
    (ADDITIONAL_GRANTS, "$0 UNDER"),
    (f"{HEADING} ?", "UNDER "),
)
_KNOWN_SENTENCE_PATTERN = rf"\b(?:{'|'.join(SENTENCES.values())})\b"
_LEGAL_TERM_PATTERN = r"\b(?:licens|copyright|redistribut|warrant(?:y|ies))"
_UNKNOWN, _OTHER = "UNKNOWN", "OTHER"
_RESERVED = "RESERVED"


def _apply_replacements(text: Column, steps: Iterable[tuple[str, str]]) -> Column:
    for pattern, replacement in steps:
        text = regexp_replace(text, pattern, replacement)
    return text


def normalise(sentence: Column) -> Column:
    """Standardise a lowercase sentence's spelling and strip punctuation and comment markers."""
    return trim(_apply_replacements(sentence, _NORMALISATION))


def _extract_sentence_ids(sentence: Column) -> Column:
    """Return the ids of the known sentences found in a normalised sentence, in order.

    There can be several, because licence clauses are often joined into one sentence.
    """
    positions = (
        struct(
            regexp_instr(sentence, lit(rf"\b(?:{pattern})\b")).alias("place"),
            lit(sentence_id).alias("name"),
        )
        for sentence_id, pattern in SENTENCES.items()
    )
    matched_ids = sort_array(F.filter(array(*positions), lambda x: x["place"] > 0))[
        "name"
    ]
    return (
        when(sentence.rlike(_KNOWN_SENTENCE_PATTERN), matched_ids)
        .when(
            sentence.startswith("spdx license identifier UNDER "), array(lit(UNLISTED))
        )
        .when(sentence.rlike(_LEGAL_TERM_PATTERN), array(lit(_UNKNOWN)))
        .when(sentence.rlike(r"\p{L}{2}"), array(lit(_OTHER)))
        .otherwise(array())
    )


def _rule_pattern(rule: LicenceRule) -> str:
    """Convert a rule to a regex over space-terminated sentence ids."""
    steps = rule.sentences.split()
    return "".join(
        f"(?:{step[:-1]} )?" if step.endswith("?") else f"{step} " for step in steps
    )


def _drop_overridden_reservations(sentence_ids: Column) -> Column:
    """Join the ids into a string, dropping ``RESERVED`` from notices that also grant a licence.

    A notice is a run of consecutive legal sentences. A single non-legal sentence after a copyright
    line does not end it, since that is usually the rest of a name that was split at an initial.
    """
    sequence = concat(array_join(sentence_ids, " "), lit(" "))
    notices = split(sequence, f"(?<={_OTHER} )(?<!COPYRIGHT {_OTHER} )(?!{_OTHER})")
    grant_pattern = "|".join(
        _rule_pattern(rule) for rule in RULES if rule.sentences != _RESERVED
    )

    def drop_reserved_if_granted(notice: Column) -> Column:
        without_reserved = replace(notice, lit(f"{_RESERVED} "))
        return when(
            notice.rlike(rf"\b(?:{grant_pattern})"), without_reserved
        ).otherwise(notice)

    return array_join(transform(notices, drop_reserved_if_granted), "")


def _match_rules(sentence_ids: Column) -> Column:
    """Return ``(strictness, licence)`` for each rule match in the sequence, from left to right."""
    sequence = _drop_overridden_reservations(sentence_ids)
    notices = regexp_extract_all(
        sequence, lit(rf"\b(?:{'|'.join(map(_rule_pattern, RULES))})"), 0
    )

    def rule_to_struct(rule: LicenceRule) -> Column:
        strictness = lit(USAGE_CATEGORIES.index(rule.usage)).alias("strictness")
        return struct(strictness, lit(rule.licence).alias("licence"))

    def classify_notice(notice: Column) -> Column:
        return case_when(
            (notice.rlike(f"^{_rule_pattern(rule)}$"), rule_to_struct(rule))
            for rule in RULES
        )

    return transform(notices, classify_notice)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Detect the licences in ``text``, adding ``licences``, ``usage`` and ``licence_sentences``.

    ``licences`` lists the distinct SPDX names in order of appearance. ``licence_sentences`` lists
    the underlying sentence ids, with ``UNKNOWN`` for an unrecognised legal sentence. ``usage`` is
    the category of the most restrictive licence, even when a choice of licences is offered. It is
    ``unknown`` if there are legal sentences but no rule matches, or if an SPDX tag combines an
    unlisted licence with free ones. Otherwise it is ``none``, including for null or empty text.
    "All rights reserved" only counts in a notice that grants no licence. Rows are processed
    independently, so duplicates get the same result.
    """
    lower_col, ids_col, matches_col = (temp_column_name() for _ in range(3))
    has_cue = exists(lit(_CUES), lambda cue: contains(lower_col, cue))
    preprocessed = _apply_replacements(col(lower_col), _DECLARATION_REPLACEMENTS)
    sentences = transform(split(preprocessed, _SENTENCE_END), normalise)
    sentence_ids = when(
        has_cue, flatten(transform(sentences, _extract_sentence_ids))
    ).otherwise(array())
    legal_ids = array_remove(ids_col, _OTHER)
    # On its own, "18+" or "3 or later" is not evidence of a licence.
    evidence_ids = array_remove(legal_ids, "GNU_LATER")
    strictest_usage = get(
        lit(list(USAGE_CATEGORIES)), array_min(col(matches_col)["strictness"])
    )
    output_columns = {
        "licences": array_distinct(array_compact(col(matches_col)["licence"])),
        "usage": coalesce(
            strictest_usage, when(size(evidence_ids) > 0, "unknown").otherwise("none")
        ),
        "licence_sentences": legal_ids,
    }
    return (
        docs.withColumn(lower_col, lower("text"))
        .withColumn(ids_col, sentence_ids)
        .withColumn(matches_col, _match_rules(col(ids_col)))
        .withColumns(output_columns)
        .drop(lower_col, ids_col, matches_col)
    )
