"""Exact deduplication by content-defined chunking, using only native Spark expressions.

1. **Chunking.** Chunk boundaries depend on the text's own bytes (Muthitacharoen et al., 2001), so
   a passage produces the same chunks regardless of its offset.
2. **Chunk IDs.** A chunk is identified by a short fingerprint that is checked for collisions.
   Chunks are deduplicated by their bytes, and distinct chunks that share a fingerprint each get a
   numeric suffix. This is the only shuffle of text, and each task sends a given chunk once.
3. **Recipes.** A text's recipe is the ordered list of its chunk IDs, about 2% of its size. Two
   texts are equal if and only if their recipes are, so only recipes need to be grouped.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    length,
    lit,
    map_from_entries,
    md5,
    posexplode_outer,
    regexp_extract_all,
    replace,
    row_number,
    sha2,
    struct,
    substring,
    transform,
    try_element_at,
    unhex,
)

from lexivote.llm.rows import doc_key, filter_by_doc_keys, with_salted_aggregates
from lexivote.plans.joins import broadcast_if_small
from lexivote.plans.lineage import store

WHITE_SPACE = " \t\n\v\f\r"

# This charset maps each byte to one character, so regexes can operate on raw bytes.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"
_CONTINUATION_BYTE = r"[\x80-\xbf]"
_MAX_BOUNDARY_BYTES = 13


def _boundary_byte_class(position: int) -> str:
    """Build a regex class matching one in every four adjacent byte values, to suit any script."""
    choices = hashlib.sha512(bytes([position])).digest()
    return (
        "["
        + "".join(rf"\x{4 * n + choice % 4:02x}" for n, choice in enumerate(choices))
        + "]"
    )


def _boundary_pattern() -> str:
    """Build the regex that matches a chunk boundary.

    Only the last byte of each UTF-8 character is tested, as the others barely vary within a script.
    """
    last_bytes = (
        f"{_boundary_byte_class(position)}(?!{_CONTINUATION_BYTE})"
        for position in range(4)
    )
    return f"(?:.(?={_CONTINUATION_BYTE})){{0,3}}+".join(last_bytes)


@dataclass(frozen=True)
class Chunker:
    """Settings and expressions for normalizing, chunking and fingerprinting texts.

    The ``ignored`` characters are removed first. After ``min_bytes``, a chunk ends at the first
    *boundary*: four consecutive characters that each fall in a fixed quarter of the byte values,
    which occurs at about 1 in 256 positions. Without a boundary it ends at ``max_bytes``. Only
    ``ignored`` affects which texts are equal; a shorter fingerprint just causes more collisions
    to resolve.
    """

    ignored: str = WHITE_SPACE
    min_bytes: int = 512
    max_bytes: int = 8192
    fingerprint_bytes: int = 12

    def __post_init__(self) -> None:
        if not 0 < self.min_bytes <= self.max_bytes - _MAX_BOUNDARY_BYTES:
            raise ValueError(
                f"min_bytes must be positive and {_MAX_BOUNDARY_BYTES} below max_bytes"
            )
        if not 1 <= self.fingerprint_bytes <= 16:
            raise ValueError("fingerprint_bytes must be from 1 to 16")

    def clean(self, text: Column | str) -> Column:
        """Remove the ignored characters and cast to binary. Null is treated as empty."""
        text = coalesce(text, lit(""))
        for character in self.ignored:
            text = replace(text, lit(character))
        return text.cast("binary")

    def cut(self, content: Column | str) -> Column:
        """Split binary content into an ordered array of chunks. Empty content has no chunks."""
        up_to_boundary = f".{{{self.min_bytes},{self.max_bytes - _MAX_BOUNDARY_BYTES}}}?{_boundary_pattern()}"
        pattern = f"(?s){up_to_boundary}|.{{1,{self.max_bytes}}}+"
        chunks = regexp_extract_all(
            decode(content, _SINGLE_BYTE_CHARSET), lit(pattern), 0
        )
        return transform(chunks, lambda chunk: encode(chunk, _SINGLE_BYTE_CHARSET))

    def fingerprint(self, chunk: Column) -> Column:
        """Return the truncated MD5 hash of a chunk."""
        return substring(unhex(md5(chunk)), 1, self.fingerprint_bytes)

    def occurrences(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc, place, chunk, fingerprint)`` for every chunk of every text."""
        # With a non-outer explode, Spark would chunk each text twice to filter empty arrays early.
        exploded = posexplode_outer(self.cut(self.clean("text"))).alias(
            "place", "chunk"
        )
        chunks = (
            docs.select(doc_key().alias("doc"), "text").select("doc", exploded).dropna()
        )
        return chunks.withColumn("fingerprint", self.fingerprint(col("chunk")))


@dataclass(frozen=True)
class ChunkedCorpus:
    """A corpus whose chunk IDs have been verified against the chunk bytes.

    ``namesakes`` holds ``(fingerprint, chunk, chunk_id)`` for chunks with a fingerprint collision,
    or is ``None`` if there are no collisions. Every other chunk uses its fingerprint as its ID.
    """

    docs: DataFrame
    chunker: Chunker
    namesakes: DataFrame | None

    @classmethod
    def of(cls, docs: DataFrame, chunker: Chunker = Chunker()) -> ChunkedCorpus:
        """Eagerly deduplicate chunks and resolve collisions. ``docs`` is read again for recipes."""
        chunks = chunker.occurrences(docs).select("fingerprint", "chunk")
        chunk_counts = chunks.distinct().groupBy("fingerprint").count()
        collisions = store(chunk_counts.where(col("count") > 1).select("fingerprint"))
        if collisions.isEmpty():
            return cls(docs, chunker, None)
        suffix = row_number().over(Window.partitionBy("fingerprint").orderBy("chunk"))
        chunk_id = concat("fingerprint", suffix.cast("string").cast("binary"))
        colliding_chunks = chunks.join(
            broadcast_if_small(collisions), "fingerprint", "left_semi"
        ).distinct()
        return cls(
            docs, chunker, store(colliding_chunks.withColumn("chunk_id", chunk_id))
        )

    def chunks(self) -> DataFrame:
        """Return ``(chunk_id, chunk)`` for each distinct chunk, enough to resolve any recipe."""
        distinct_chunks = (
            self.chunker.occurrences(self.docs)
            .select("fingerprint", "chunk")
            .distinct()
        )
        if self.namesakes is None:
            return distinct_chunks.toDF("chunk_id", "chunk")
        joined = distinct_chunks.join(self.namesakes, distinct_chunks.columns, "left")
        return joined.select(
            coalesce("chunk_id", "fingerprint").alias("chunk_id"), "chunk"
        )

    def recipes(self) -> DataFrame:
        """Return ``(doc_id, doc, n_chars, text_sha256, recipe)`` for each row.

        ``n_chars`` is the length of the original text; ``text_sha256`` hashes the cleaned text.
        """
        chunker = self.chunker
        cleaned = self.docs.select(
            "doc_id",
            doc_key().alias("doc"),
            coalesce(length("text"), lit(0)).alias("n_chars"),
            chunker.clean("text").alias("content"),
        )
        fingerprints = transform(chunker.cut("content"), chunker.fingerprint)
        hash_columns = {"text_sha256": sha2("content", 256), "recipe": fingerprints}
        base_recipes = cleaned.withColumns(hash_columns).drop("content")
        if self.namesakes is None:
            return base_recipes
        id_overrides = (
            chunker.occurrences(self.docs)
            .join(broadcast_if_small(self.namesakes), ["fingerprint", "chunk"])
            .groupBy("doc", "place")
            .agg(F.min("chunk_id").alias("chunk_id"))
            .groupBy("doc")
            .agg(
                map_from_entries(collect_list(struct("place", "chunk_id"))).alias("ids")
            )
        )
        resolved_recipe = transform(
            "recipe", lambda x, i: coalesce(try_element_at("ids", i), x)
        )
        joined = base_recipes.join(id_overrides, "doc", "left").withColumn(
            "recipe", resolved_recipe
        )
        return joined.select(*base_recipes.columns)


def _assign_duplicate_groups(docs: DataFrame, chunker: Chunker) -> DataFrame:
    """Return each row's recipe with the size and ``best`` member of its duplicate group."""
    recipes = store(ChunkedCorpus.of(docs, chunker).recipes())
    sort_key = struct(-col("n_chars"), col("doc.id"), "doc_id")
    grouped = with_salted_aggregates(
        recipes.withColumn("standing", sort_key),
        ["recipe"],
        col("doc"),
        best=(F.min("standing"), F.min),
        group_size=(count("*"), F.sum),
    )
    return grouped.withColumn("kept", col("standing") == col("best"))


def exact_duplicate_groups(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256, recipe)`` for each row.

    Texts are duplicates if they are identical after removing the ignored characters. Each group
    keeps the longest original text, with ties broken by the smallest ID.

    Null, empty and blank texts are all equal and have an empty recipe. Null IDs sort last. Every
    copy of a repeated row counts towards ``group_size`` and gets the same ``kept`` value. Other
    columns are ignored, and an empty input returns no rows.
    """
    groups = _assign_duplicate_groups(docs, chunker).withColumn(
        "keep_id", col("best.doc_id")
    )
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256", "recipe"
    )


def drop_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return one copy of each row kept by :func:`exact_duplicate_groups`, with all its columns."""
    return filter_by_doc_keys(
        docs, _assign_duplicate_groups(docs, chunker).where("kept")
    )
