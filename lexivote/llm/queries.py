"""Queries that run each operator with its production settings, given ``(spark, data_dir)``."""

from __future__ import annotations

import os
import warnings
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    crc32,
    floor,
    get,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    transform,
    trim,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from lexivote.llm.chats import format_chats
from lexivote.llm.filter_audit import audit_filters, default_text_filters
from lexivote.llm.language import LanguageBloomFilters
from lexivote.llm.licences import scan_licences
from lexivote.llm.near_duplicates import near_duplicate_groups
from lexivote.llm.neighbours import PermutationIndex
from lexivote.llm.packing import split_into_sequences
from lexivote.llm.personal_data import replace_personal_data
from lexivote.llm.pieces import PieceModel
from lexivote.llm.quality import QualityModel
from lexivote.llm.recipes import exact_duplicate_groups
from lexivote.llm.shingles import SimilarityRule
from lexivote.llm.substrings import remove_duplicate_substrings
from lexivote.llm.whitening import WhiteningModel
from lexivote.plans.partitions import ensure_min_partitions
from lexivote.sources.tables import table_path

KEY_SETTING = "spark.lexivote.surrogates.secret"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with at least one partition per core."""
    return ensure_min_partitions(spark.read.parquet(table_path(data_dir, table)))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def load_surrogate_key(spark: SparkSession, key_file: str) -> None:
    """Load the secret key from a file into the session config, keeping it off the command line."""
    spark.conf.set(KEY_SETTING, Path(key_file).read_text().strip())


def surrogate_key(spark: SparkSession) -> str:
    """Return the ``KEY_SETTING`` value, or warn and return an insecure default for testing only."""
    key = spark.conf.get(KEY_SETTING, None)
    if key is None:
        warnings.warn(
            f"{KEY_SETTING} is unset, so anyone can test guesses at the originals"
        )
        return "lexivote"
    return key


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 20 or more words; return word counts and a digest of the rest."""
    deduplicated = remove_duplicate_substrings(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalised_text = regexp_replace(
        coalesce("text", lit("")), r"[\t-\r ]{2,}|[\t-\r]", " "
    )
    digest = sha2(trim(normalised_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% similarity of their 4-word shingles."""
    return near_duplicate_groups(
        read(spark, data_dir, "documents"), SimilarityRule(shingle_words=4)
    )


def pack(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Split documents into sequences of at most 4096 word-level BPE ids.

    Each sequence holds a single document segment, so its ``offset`` is always 0.
    """
    vocab_path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    sequences = split_into_sequences(docs, vocab_path, end_id=2, with_ids=with_ids)
    return sequences.select(
        "doc_id",
        "start",
        "length",
        col("checksum").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("bigint").alias("offset"),
        "bucket",
        *(["ids"] if with_ids else []),
    )


def power_of_two_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the training sequences."""
    return pack(read(spark, data_dir, "documents"), with_ids=False)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, quality probability and filter flags."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = QualityModel.fit(docs, read(spark, data_dir, "labels")).judge(docs)
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "probability")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.where(col("vec_id") % 50 == 0), k=5
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Training excludes a 20% holdout and rows with null ids."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    is_holdout = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = LanguageBloomFilters.fit(docs.where(~is_holdout)).identify(docs)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify the round trip."""
    model = PieceModel.load(tokenizer_file("piece_bpe_32k.model"))
    encoded = model.encode(read(spark, data_dir, "documents"), verify=True)
    return encoded.select(
        "doc_id", array_size("ids").alias("n_ids"), "round_trip", "ids"
    )


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data in each document with surrogate values."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, surrogate_key(spark))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences each document declares and report what they permit."""
    return scan_licences(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format logged conversations for training, dropping any that is a prefix of a longer one."""
    return format_chats(read(spark, data_dir, "conversations"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace and pick one to keep per group."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return exact_duplicate_groups(docs).drop("recipe")


EQUAL_TEXTS_SQL = r"""
SELECT doc_id, first(doc_id) OVER ranked AS keep_id, count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept, sha256(cleaned) AS text_sha256
FROM (SELECT doc_id, length(coalesce(text, '')) AS n_chars,
             regexp_replace(coalesce(text, ''), '[ \x09-\x0D]', '', 'g') AS cleaned FROM documents)
WINDOW equal AS (PARTITION BY cleaned), ranked AS (equal ORDER BY n_chars DESC, doc_id)"""


def _to_fixed_point(entry: Column) -> Column:
    """Quantise an entry to fixed point (units of 1/64, plus a bias).

    Returns null if the entry is not finite or is too large.
    """
    scaled = entry.cast("double") * 64
    return when(F.abs(scaled) < 2.0**62, floor(scaled) + 1_000_000)


def _scaled_squared_distance(model: WhiteningModel) -> Column:
    """Return a vector's squared distance from the mean, scaled by ``n_rows`` squared.

    The result is null if it cannot be computed exactly.
    """
    sums = [int(total) if abs(total) < 2**53 else None for total in model.total]
    deviations = zip_with(
        "embedding",
        lit(sums).cast("array<bigint>"),
        lambda entry, total: try_subtract(
            try_multiply(entry, lit(model.n_rows)), total
        ),
    )
    zero = lit(0).cast("bigint")
    return aggregate(deviations, zero, lambda acc, x: try_add(acc, try_multiply(x, x)))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 32 whitened components of each fixed-point embedding, one per row."""
    embeddings = read(spark, data_dir, "embeddings")
    quantised = embeddings.select(
        "vec_id", transform("embedding", _to_fixed_point).alias("embedding")
    )
    model = WhiteningModel.fit(quantised, n_components=32)
    whitened = model.apply(quantised).withColumn(
        "deviation", _scaled_squared_distance(model)
    )
    exploded = whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("index", "whitened")
    )
    explained = lit(model.explained.tolist()).cast("array<double>")
    return exploded.select(
        "vec_id",
        (col("index") + 1).alias("component"),
        lit(model.n_rows).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        get(explained, col("index")).alias("explained"),
        lit(model.identity_error(quantised)).alias("identity_error"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the five default filters remove per language, for all 120 filter orderings."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    return audit_filters(docs, default_text_filters(), labels)


FILTER_ORDERS_SQL = r"""
WITH RECURSIVE
started AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM started, unnest(['A', 'B', 'C', 'D', 'E']) AS t(letter)
    WHERE NOT contains(filter_order, letter)),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^ \x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT part, quality, toxic, concat(
        CASE WHEN len(words) < 100 THEN 'A' END,
        CASE WHEN 100 * list_unique(words) < 80 * len(words) THEN 'B' END,
        CASE WHEN 10 * len(regexp_extract_all(body, '[A-Z]')) > length(body) THEN 'C' END,
        CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)),
steps AS (
    SELECT *, filter_order[step] AS own, contains(failed, own) AS fails,
           translate(failed, left(filter_order, step - 1), '') = failed AS arrives
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), started, range(1, 6) AS t(step)
    WHERE length(filter_order) = 5)
SELECT part, filter_order, step::INT AS step,
       sum(if(arrives AND NOT fails, n, 0))::BIGINT AS kept,
       sum(if(arrives AND fails, n, 0))::BIGINT AS removed,
       sum(if(fails AND NOT arrives, n, 0))::BIGINT AS redundant,
       sum(if(failed = own, n, 0))::BIGINT AS unique_fails,
       sum(if(arrives AND fails AND quality = 1, n, 0))::BIGINT AS good_lost,
       sum(if(arrives AND fails AND toxic = 1, n, 0))::BIGINT AS toxic_lost,
       sum(removed) OVER (PARTITION BY part, own)::BIGINT AS shapley
FROM steps GROUP BY part, filter_order, step, own"""
