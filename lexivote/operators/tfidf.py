"""TF-IDF weighting.

A word's ``tf`` is its share of a text's in-dictionary tokens, and its weight is ``tf`` times
``ln(lines / pages containing the word)``. There is no smoothing or normalisation, and zero weights
are kept.

Spark ML's estimators smooth the IDF and do not break dictionary ties deterministically, so both are
computed here and passed to its transformers, which vectorise each row without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    col,
    concat,
    crc32,
    isnotnull,
    lit,
    transform,
    unwrap_udt,
    when,
    xxhash64,
)

from lexivote.functions.text import words
from lexivote.operators.dictionary import (
    DICTIONARY_SIZE,
    MAX_DICTIONARY_SIZE,
    validate_dictionary_size,
    select_dictionary,
    with_idf,
    word_counts,
)
from lexivote.operators.vectors import (
    from_ml,
    non_vector_columns,
    pack_vectors,
    to_ml,
    explode_vectors,
)
from lexivote.plans import joins
from lexivote.plans.counting import item_counts
from lexivote.plans.lineage import materialize, store
from lexivote.plans.partitions import repartition_if_large
from lexivote.sources.dump import Dump


class Vectorizer:
    """Converts texts to vectors using a fixed dictionary, without a shuffle."""

    def __init__(self, spark: SparkSession, entries: pa.Table) -> None:
        """``entries`` must have ``word`` and ``pos``, plus ``idf`` unless only counting words."""
        self.spark = spark
        self.entries = entries.sort_by("pos")

    @classmethod
    def of(cls, dictionary: DataFrame) -> Vectorizer:
        """Create a vectorizer from a dictionary DataFrame, checking its size before collecting."""
        if dictionary.count() > MAX_DICTIONARY_SIZE:
            raise ValueError(
                f"a dictionary may hold at most {MAX_DICTIONARY_SIZE} words"
            )
        return cls(dictionary.sparkSession, dictionary.toArrow())

    def __len__(self) -> int:
        return self.entries.num_rows

    @cached_property
    def dictionary(self) -> DataFrame:
        """The dictionary as a DataFrame."""
        return self.spark.createDataFrame(self.entries)

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        # Equivalent to ``from_vocabulary``, which takes seconds to send words to the JVM one by one.
        jvm = self.spark._jvm
        joined_words = " ".join(self.entries["word"].to_pylist())
        vocabulary = jvm.java.util.regex.Pattern.compile(" ").split(joined_words)
        model = CountVectorizerModel(
            jvm.org.apache.spark.ml.feature.CountVectorizerModel(vocabulary)
        )
        return model.setInputCol("words").setOutputCol("counts")

    def count(self, texts: DataFrame, key: str, text_col: str) -> DataFrame:
        """Return ``(key, counts)`` with dictionary word counts as a possibly empty ML vector."""
        return self._counter.transform(
            texts.select(key, words(text_col).alias("words"))
        ).drop("words")

    def merge_lines(self, lines: DataFrame) -> DataFrame:
        """Sum stored ``(doc_id, counts)`` rows into at most one row per page."""
        return _merge_duplicate_ids(lines, len(self))

    def _weighted(self, counts: DataFrame) -> DataFrame:
        idf = Vectors.dense(self.entries["idf"].to_numpy() if len(self) else [0.0])
        term_freqs = Normalizer(p=1.0, inputCol="counts", outputCol="tf").transform(
            counts
        )
        idf_scaler = ElementwiseProduct(
            scalingVec=idf, inputCol="tf", outputCol="vector"
        )
        return idf_scaler.transform(term_freqs).drop("counts", "tf")

    def weigh(self, counts: DataFrame) -> DataFrame:
        """Convert ``counts`` to TF-IDF vectors. Rows without a dictionary word get no vector."""
        return from_ml(self._weighted(counts), "vector")

    def weigh_densely(self, counts: DataFrame, width: int) -> DataFrame:
        """Convert ``counts`` to ``vector``, a dense array of weights zero-padded to ``width``."""
        if width < len(self):
            raise ValueError(f"{len(self)} words do not fit a width of {width}")
        padding = array_repeat(lit(0.0), width - len(self))
        dense = F.slice(vector_to_array("vector"), 1, len(self))
        return self._weighted(counts).withColumn("vector", concat(dense, padding))

    def vectorize(
        self, texts: DataFrame, key: str = "query_id", text_col: str = "query_text"
    ) -> DataFrame:
        """Return ``(key, positions, weights)`` per text with a dictionary word; keys are unique."""
        return self.weigh(self.count(texts, key, text_col))

    def spell_out(self, counts: DataFrame) -> DataFrame:
        """Explode ``counts`` into one ``(pos, word, n, tf, weight)`` row per word."""
        vectors = from_ml(counts, "counts")
        passthrough_cols = non_vector_columns(vectors)
        total = aggregate("weights", lit(0.0), lambda acc, n: acc + n)
        terms = explode_vectors(vectors.withColumn("total", total)).withColumnRenamed(
            "weight", "n"
        )
        tf = col("n") / col("total")
        return terms.join(
            broadcast(self.dictionary.select("pos", "word", "idf")), "pos"
        ).select(
            *passthrough_cols,
            "pos",
            "word",
            col("n").cast("long"),
            tf.alias("tf"),
            (tf * col("idf")).alias("weight"),
        )


def document_frequencies(entries: DataFrame, n_lines: int) -> DataFrame:
    """Compute ``(pos, df, idf)`` from entries with one row per page and position."""
    return with_idf(entries.groupBy("pos").agg(F.count("*").alias("df")), n_lines)


def _merge_duplicate_ids(lines: DataFrame, width: int) -> DataFrame:
    """Sum the stored ``(doc_id, counts)`` rows that share an id.

    Duplicates are found with one aggregation over the ids alone. Only their vectors are shuffled,
    pre-aggregated by id and position, so even a heavily skewed id reduces to one entry per word.
    Other pages are not shuffled, provided the hashes of the duplicate ids can be broadcast.
    """
    id_hash = xxhash64("doc_id")
    duplicate_hashes = (
        lines.groupBy(id_hash.alias("page"))
        .count()
        .where(col("count") > 1)
        .select("page")
    )
    collected = duplicate_hashes.limit(joins.MAX_BROADCAST_KEYS + 1).toArrow()
    if not collected:
        return lines
    use_broadcast = joins.can_broadcast(len(collected), collected.nbytes)
    if use_broadcast:
        duplicate_hashes = broadcast(
            lines.sparkSession.createDataFrame(collected, duplicate_hashes.schema)
        )
    unique, duplicates = (
        lines.join(duplicate_hashes, id_hash == col("page"), how)
        for how in ("anti", "semi")
    )
    terms = explode_vectors(from_ml(duplicates, "counts"))
    summed = terms.groupBy("doc_id", "pos").agg(F.sum("weight").alias("weight"))
    merged = to_ml(pack_vectors(summed, "doc_id"), "counts", width)
    return (
        unique.union(materialize(merged))
        if use_broadcast
        else store(unique.union(merged))
    )


@dataclass(frozen=True)
class TfidfModel:
    """A TF-IDF model fitted on a corpus.

    Attributes:
        vectorizer: holds the dictionary as ``(word, pos, cnt, df, idf)``.
        counts: stored ``(doc_id, counts)`` for every page with a dictionary word.
        n_lines: the corpus size used to compute ``idf``.
    """

    vectorizer: Vectorizer
    counts: DataFrame
    n_lines: int

    @classmethod
    def fit(cls, documents: DataFrame, size: int = DICTIONARY_SIZE) -> TfidfModel:
        """Fit on ``(doc_id, body)`` rows. All rows count as lines, even those that are all null.

        The first pass builds the dictionary and the second converts each row to a count vector,
        which is stored once. Only word totals, ids and the entries of duplicate ids are shuffled.
        """
        spark = documents.sparkSession
        count_vectorizer = Vectorizer(
            spark, select_dictionary(word_counts(documents), size).toArrow()
        )
        # Null the id of a line without a dictionary word, so it counts as a line but not as a page.
        page_id = when(F.size(unwrap_udt("counts")["indices"]) > 0, col("doc_id"))
        lines = store(
            count_vectorizer.count(documents, "doc_id", "body").withColumn(
                "doc_id", page_id
            )
        )
        n_lines = lines.count()
        counts = count_vectorizer.merge_lines(lines.where(isnotnull("doc_id")))
        doc_freqs = document_frequencies(
            explode_vectors(from_ml(counts, "counts")), n_lines
        )
        entries = count_vectorizer.entries.join(doc_freqs.toArrow(), "pos")
        vectorizer = Vectorizer(
            spark, entries.select(["word", "pos", "cnt", "df", "idf"])
        )
        return cls(vectorizer, counts, n_lines)

    @classmethod
    def fit_dump(cls, dump: Dump, size: int = DICTIONARY_SIZE) -> TfidfModel:
        """Fit on a dump. Its rejected lines count towards the corpus size."""
        return cls.fit(dump.documents(), size)

    @property
    def dictionary(self) -> DataFrame:
        """The fitted dictionary as ``(word, pos, cnt, df, idf)``."""
        return self.vectorizer.dictionary

    def of_pages(self, pages: DataFrame) -> TfidfModel:
        """Restrict the model to the distinct ``pages``, adding their columns to the vectors.

        Counts compress far better than weights, so the join runs before weighting.
        Each task joins a bounded number of entries.
        """
        n_entries = int(self.vectorizer.entries["df"].to_numpy().sum())
        counts, pages = (
            repartition_if_large(df, n_entries, "doc_id") for df in (self.counts, pages)
        )
        return replace(self, counts=counts.join(pages, "doc_id"))

    def count_vectors(self) -> DataFrame:
        """Return ``(doc_id, positions, weights)`` with raw term counts as weights."""
        return from_ml(self.counts, "counts")

    def vectors(self) -> DataFrame:
        """Return ``(doc_id, positions, weights)``. Derived row by row, so cheap to recompute."""
        return self.vectorizer.weigh(self.counts)

    def dense_vectors(self, width: int) -> DataFrame:
        """Return ``(doc_id, vector)`` with dense arrays zero-padded to ``width``."""
        return self.vectorizer.weigh_densely(self.counts, width)

    def entries(self) -> DataFrame:
        """Return ``(doc_id, pos, word, tf, weight)`` for every dictionary word of every page."""
        return self.vectorizer.spell_out(self.counts).drop("n")


def hashed_tfidf_entries(
    pages: DataFrame, n_lines: int, width: int = DICTIONARY_SIZE
) -> DataFrame:
    """Compute ``(doc_id, pos, tf, weight)`` with feature hashing instead of a dictionary.

    ``pos`` is a word's CRC-32 mod ``width``. Rare and unseen words are included, at the cost of
    merging words whose hashes collide.
    """
    validate_dictionary_size(width)
    positions = transform(
        words("body"), lambda word: crc32(word.cast("binary")) % width
    )
    counts = store(item_counts(pages, "doc_id", positions.cast("array<int>"), "pos"))
    doc_freqs = document_frequencies(counts, n_lines)
    tf = col("n") / col("total")
    terms = counts.withColumn("tf", tf).join(broadcast(doc_freqs), "pos")
    return terms.select("doc_id", "pos", "tf", (col("tf") * col("idf")).alias("weight"))
