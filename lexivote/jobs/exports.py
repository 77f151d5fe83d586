"""Jobs that export a dump's vectors in formats for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexivote.operators.dictionary import DICTIONARY_SIZE
from lexivote.operators.postings import build_posting_blocks
from lexivote.operators.tfidf import TfidfModel
from lexivote.sources import files
from lexivote.sources.dump import Dump
from lexivote.sources.sinks import write_with_bloom_filter, write_table

FORMS = ("sparse", "dense", "index")
# Zeros compress to almost nothing on disk, so dense row groups are capped by their decoded size.
_NUMBERS_PER_GROUP = 2_000_000
# About 1 MB of postings per row group, which is the minimum read for a single-word lookup.
BLOCKS_PER_GROUP = 512


def write_sparse(model: TfidfModel, output: str) -> DataFrame:
    """Write and return one ``(doc_id, pos, word, tf, weight)`` row for each word of each page."""
    return write_table(model.entries(), output)


def write_dense(
    model: TfidfModel, output: str, width: int = DICTIONARY_SIZE
) -> DataFrame:
    """Write and return one ``(doc_id, vector)`` row per page, with ``width`` dimensions."""
    return write_table(model.dense_vectors(width), output, _NUMBERS_PER_GROUP // width)


def write_index(model: TfidfModel, output: str) -> DataFrame:
    """Write and return the inverted index, sorted by word to enable row group skipping."""
    return write_with_bloom_filter(
        build_posting_blocks(model.entries()), output, "word", BLOCKS_PER_GROUP
    )


def export_vectors(
    spark: SparkSession,
    dump: str,
    output: str,
    form: str = "sparse",
    size: int = DICTIONARY_SIZE,
) -> DataFrame:
    """Fit on a dump and export all its vectors in sparse, dense or inverted index format."""
    if form not in FORMS:
        raise ValueError(f"form must be one of {FORMS}, not {form!r}")
    files.validate_output_paths(spark, output)
    model = TfidfModel.fit_dump(Dump.read(spark, dump), size)
    if form == "dense":
        return write_dense(model, output, size)
    return (
        write_index(model, output) if form == "index" else write_sparse(model, output)
    )
