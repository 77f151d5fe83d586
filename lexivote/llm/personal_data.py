"""Pseudonymise personal data (PII) by replacing it with realistic surrogates.

:mod:`lexivote.llm.names` first detects the person names in each text, then a single scan finds all
mentions. Each distinct entity gets one surrogate across the corpus, which is checked for collisions
with all other surrogates and all real values. Two mentions are therefore equal after replacement if
and only if they were equal before. All logic uses native Spark expressions, with no Python UDFs.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    from_json,
    inline,
    lit,
    map_from_entries,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    when,
)

from lexivote.llm import entities, surrogates
from lexivote.llm.names import find_names
from lexivote.llm.rows import join_on_doc_key, doc_key, salted_join, temp_column_name
from lexivote.plans.joins import broadcast_if_small
from lexivote.plans.lineage import materialize, store, stored

_ENTITY_KEYS = ["kind", "value"]
_MAX_ATTEMPTS = 60


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return ``(doc, place, names, kind, lead, body, value)`` for each mention, in text order.

    The ``names`` searched for in a document are set only on its first row.
    """
    doc_texts = docs.select(doc_key().alias("doc"), "text")
    with_names = doc_texts.join(broadcast_if_small(find_names(docs)), "doc", "left")
    matches = regexp_extract_all("text", entities.pattern_with_names(col("names")), 0)
    # With a non-outer explode, Spark would scan each text twice more to filter empty arrays early.
    exploded = posexplode_outer(matches).alias("place", "mention")
    mentions = with_names.select("doc", "names", exploded).where(
        col("mention").isNotNull()
    )
    return mentions.select(
        "doc",
        "place",
        when(col("place") == 0, col("names")).alias("names"),
        inline(array(entities.parse_mention(col("mention")))),
    )


def _draw_unique_surrogates(
    pending: DataFrame, assigned: DataFrame, candidate: Column
) -> DataFrame:
    """Extend ``assigned`` with a unique surrogate for each entity in the materialized ``pending``.

    If several entities draw the same unused surrogate, the smallest value gets it and the others
    retry.
    """
    real_values = pending.select("kind", col("value").alias("surrogate"))
    for attempt in range(_MAX_ATTEMPTS):
        if pending.isEmpty():
            return assigned
        newly_assigned = materialize(
            pending.withColumn("attempt", lit(attempt))
            .select(*_ENTITY_KEYS, explode(array(candidate)).alias("surrogate"))
            .join(
                real_values.union(assigned.select(*real_values.columns)),
                real_values.columns,
                "left_anti",
            )
            .groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"))
        )
        assigned = assigned.unionByName(newly_assigned)
        pending = materialize(pending.join(newly_assigned, _ENTITY_KEYS, "left_anti"))
    raise RuntimeError(
        f"some entities found no free surrogate in {_MAX_ATTEMPTS} attempts"
    )


def _mailbox_name_surrogates(
    distinct_entities: DataFrame, person_surrogates: DataFrame
) -> DataFrame:
    """Map word positions to name surrogates (``own``) for each email address containing names."""
    words = posexplode(regexp_extract_all("value", lit(surrogates.MAILBOX_WORD), 0))
    email_words = distinct_entities.where(col("kind") == "email").select(
        *_ENTITY_KEYS, words.alias("place", "word")
    )
    matched_words = salted_join(
        email_words,
        person_surrogates.select(col("value").alias("word"), "surrogate"),
        ["word"],
    )
    surrogates_by_position = map_from_entries(
        collect_list(struct("place", "surrogate"))
    )
    return matched_words.groupBy(*_ENTITY_KEYS).agg(surrogates_by_position.alias("own"))


def assign_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """Return ``(kind, value, surrogate)`` for each distinct entity.

    Surrogates are unique. Known given names are permuted among themselves, and no other surrogate
    equals a real value. Person names are assigned first, so that email addresses can reuse their
    surrogates.
    """
    distinct_entities = materialize(mentions.select(*_ENTITY_KEYS).distinct())
    is_person = col("kind") == "person"
    given_name_map = from_json(
        lit(json.dumps(surrogates.build_given_name_mapping(key))), "map<string, string>"
    )
    single_row = mentions.sparkSession.range(0, 1, 1, 1)
    known_names = single_row.select(lit("person"), explode(given_name_map)).toDF(
        *_ENTITY_KEYS, "surrogate"
    )
    candidate = surrogates.draw_surrogate(
        key, col("kind"), col("value"), col("attempt")
    )
    unknown_names = materialize(
        distinct_entities.where(is_person).join(
            broadcast(known_names), _ENTITY_KEYS, "left_anti"
        )
    )
    person_surrogates = _draw_unique_surrogates(unknown_names, known_names, candidate)
    other_entities = materialize(
        distinct_entities.where(~is_person).join(
            _mailbox_name_surrogates(distinct_entities, person_surrogates),
            _ENTITY_KEYS,
            "left",
        )
    )
    return _draw_unique_surrogates(
        other_entities,
        person_surrogates,
        surrogates.replace_mailbox_names(candidate, col("own")),
    )


def _build_replacements(docs: DataFrame, key: str) -> DataFrame:
    """Return the ordered ``kinds`` and replacement ``texts`` for each ``doc`` with mentions.

    A very frequent entity is a single row in the surrogate mapping, so the join is salted to handle
    skew. Each document collects only its own mentions.
    """
    with stored(find_mentions(docs)) as mentions:
        format_args = map(col, ("kind", "lead", "body", "surrogate"))
        replacement = struct(
            "place", "kind", surrogates.format_surrogate(*format_args).alias("text")
        )
        replacements_by_doc = (
            salted_join(mentions, assign_surrogates(mentions, key), _ENTITY_KEYS)
            .groupBy("doc")
            .agg(
                sort_array(collect_set(replacement)).alias("new"),
                F.max("names").alias("names"),
            )
        )
        kinds = col("new.kind").alias("kinds")
        texts = col("new.text").alias("texts")
        return store(replacements_by_doc.select("doc", "names", kinds, texts))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text``, adding ``n_replaced`` and the sorted ``entity_kinds``.

    The kinds are ``email``, ``phone``, ``ip``, ``ipv6``, ``mac``, ``card``, ``iban``, ``ssn``,
    ``secret`` and ``person``, which is counted once per word of a name. If a text contains a person
    name, standalone occurrences of its words and of all known given names are also replaced. A
    name maps to the same surrogate in upper case and within an email address.
    The result is deterministic for a given ``key`` and corpus. Anyone with the key can test guesses
    of the original values, and it appears in Spark's query plans and event logs, so protect those
    too.

    Null or empty texts and texts without mentions are unchanged. Every row is returned regardless
    of its id, and duplicate rows get the same result.
    """
    if not key:
        raise ValueError("the key is empty")
    temp_col = temp_column_name()
    replacements = col(temp_col)
    text = col("text")
    pattern = entities.pattern_with_names(replacements["names"])
    rewritten = surrogates.interleave(split(text, pattern), replacements["texts"])
    kinds = coalesce(replacements["kinds"], array())
    columns = {
        "text": when(replacements.isNull(), text).otherwise(rewritten),
        "n_replaced": size(kinds).cast("bigint"),
        "entity_kinds": sort_array(array_distinct(kinds)),
    }
    return (
        join_on_doc_key(docs, _build_replacements(docs, key), temp_col)
        .withColumns(columns)
        .drop(temp_col)
    )
