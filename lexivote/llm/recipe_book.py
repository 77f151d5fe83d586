"""A persistent chunk store for incremental deduplication of new batches against a corpus.

A new batch is chunked with the same settings and its chunks are matched to the stored ones byte for
byte. Each text thus gets a recipe (an ordered list of chunk ids) in terms of the store's ids, and
only recipes are compared. The original documents are never re-read.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    substring,
    when,
)

from lexivote.llm.recipes import ChunkedCorpus, Chunker
from lexivote.llm.rows import doc_key, filter_by_doc_keys
from lexivote.plans.joins import HotKeys, broadcast_if_small, skew_join
from lexivote.plans.lineage import store
from lexivote.sources import files

_SETTINGS_SCHEMA = "ignored string, min_bytes int, max_bytes int, fingerprint_bytes int"


def _collect_ordered(order_col: str, value: Column) -> Column:
    """Collect a group's values sorted by ``order_col``, counting duplicate rows once."""
    return sort_array(collect_set(struct(order_col, value.alias("value"))))["value"]


@dataclass(frozen=True)
class ChunkStore:
    """A chunked corpus persisted as Parquet.

    Attributes:
        chunker: the chunking settings used to build the store.
        chunks: ``(chunk_id, chunk)`` for each distinct chunk.
        recipes: ``(recipe, keep_id)`` for each distinct text, with its canonical document id.
    """

    chunker: Chunker
    chunks: DataFrame
    recipes: DataFrame

    @classmethod
    def write(
        cls, docs: DataFrame, path: str, chunker: Chunker = Chunker()
    ) -> ChunkStore:
        """Write a corpus to a new directory.

        The settings are written last, so a partially written store cannot be read.
        """
        spark = docs.sparkSession
        files.validate_output_paths(spark, path)
        corpus = ChunkedCorpus.of(docs, chunker)
        canonical_id = F.min(struct(-col("n_chars"), col("doc.id"), "doc_id"))["doc_id"]
        corpus.chunks().write.parquet(f"{path}/chunks")
        distinct_recipes = (
            corpus.recipes().groupBy("recipe").agg(canonical_id.alias("keep_id"))
        )
        distinct_recipes.write.parquet(f"{path}/recipes")
        spark.createDataFrame([astuple(chunker)], _SETTINGS_SCHEMA).write.parquet(
            f"{path}/settings"
        )
        return cls.read(spark, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> ChunkStore:
        """Load a store saved at ``path`` by :meth:`write`."""
        settings, chunks, recipes = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("settings", "chunks", "recipes")
        )
        return cls(Chunker(*settings.first()), chunks, recipes)

    def _translate(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc, recipe)`` for each text that has chunks. Unknown chunks get empty ids."""
        occurrences = self.chunker.occurrences(docs)
        counts = store(occurrences.groupBy("fingerprint").count())
        fingerprint = substring("chunk_id", 1, self.chunker.fingerprint_bytes)
        stored_chunks = self.chunks.withColumnRenamed("chunk", "held").withColumn(
            "fingerprint", fingerprint
        )
        stored_chunks = stored_chunks.join(
            broadcast_if_small(counts.select("fingerprint")), "fingerprint", "left_semi"
        )
        candidates = HotKeys.counted(counts, "fingerprint", "count").join(
            occurrences, stored_chunks, "left"
        )
        verified_id = when(col("chunk") == col("held"), col("chunk_id"))
        chunk_ids = candidates.groupBy("doc", "place").agg(
            F.max(verified_id).alias("id")
        )
        recipe = _collect_ordered("place", coalesce("id", lit(b"")))
        return chunk_ids.groupBy("doc").agg(recipe.alias("recipe"))

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        doc_keys = docs.select("doc_id", doc_key().alias("doc"))
        batch_recipes = doc_keys.join(self._translate(docs), "doc", "left")
        recipe = coalesce("recipe", array().cast("array<binary>"))
        known_recipes = self.recipes.withColumn("is_known", lit(True))
        joined = skew_join(
            store(batch_recipes.withColumn("recipe", recipe)),
            known_recipes,
            "recipe",
            "left",
        )
        return joined.fillna({"is_known": False})

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Look up each row's text in the store and return ``(doc_id, is_known, keep_id)``.

        Null, empty and blank texts are treated as equal. Duplicate rows each get a result, other
        columns are ignored, and an empty store matches nothing. Rows within the batch are not
        compared with each other.
        """
        return self._verdicts(docs).select("doc_id", "is_known", "keep_id")

    def drop_known(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose text is not in the store, once each and with all their columns."""
        return filter_by_doc_keys(docs, self._verdicts(docs).where("NOT is_known"))
