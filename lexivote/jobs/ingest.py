"""Jobs that ingest, validate and clean raw dumps and link files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    isnotnull,
    lit,
    replace,
)

from lexivote.functions import markup
from lexivote.operators.audits import dump_report
from lexivote.operators.cleanup import validate_links, deduplicate_links
from lexivote.plans.lineage import released, store
from lexivote.sources import files
from lexivote.sources.dump import Dump, parse_pages, read_lines
from lexivote.sources.links import (
    CSV,
    is_valid_link,
    parse_link_lines,
    filter_valid_links,
)
from lexivote.sources.sinks import write_table


class MalformedLineError(ValueError):
    """Raised when a line looks like a page but cannot be parsed."""


def ingest_pages(spark: SparkSession, dump: str, output: str) -> DataFrame:
    """Parse a page dump into a table of ids and bodies, quarantining all other lines.

    Writes ``pages``, ``quarantine`` (each rejected line with its reason) and ``summary`` under
    ``output``. The summary's ``n_lines`` is the corpus size used for IDF. Returns the written pages.
    """
    files.validate_output_paths(spark, output)
    source = Dump.read(spark, dump)
    pages_df = write_table(parse_pages(source.lines), f"{output}/pages")
    rejected_df = write_table(source.rejected(), f"{output}/quarantine")
    flags_df = pages_df.select(lit(True).alias("kept")).union(
        rejected_df.select(lit(False))
    )
    summary_df = flags_df.agg(
        count("*").alias("n_lines"), count_if("kept").alias("n_pages")
    )
    write_table(summary_df, f"{output}/summary")
    return pages_df


def ingest_links(
    spark: SparkSession, links: str, output: str, dialect: str = CSV
) -> DataFrame:
    """Parse headerless link files into a table of ids and categories, quarantining invalid lines.

    Writes ``links`` and ``quarantine`` (the raw lines) under ``output``. Returns the written links.
    """
    files.validate_output_paths(spark, output)
    parsed_df = parse_link_lines(read_lines(spark, links), dialect)
    write_table(
        parsed_df.where(~is_valid_link()).select("dump_file", "line"),
        f"{output}/quarantine",
    )
    return write_table(filter_valid_links(parsed_df), f"{output}/links")


def clean_link_table(links: DataFrame, pages_df: DataFrame, output: str) -> DataFrame:
    """Validate and repair raw links against the ids in ``pages_df``, and return the written links.

    Writes two tables under ``output``: ``links``, which can be used to fit a classifier, and
    ``quarantine``, which holds each rejected row unchanged along with its ``reason``.
    """
    files.validate_output_paths(links.sparkSession, output)
    with released():
        checked_df = store(validate_links(links, pages_df))
        write_table(
            checked_df.where(isnotnull("reason")).drop("page_id"),
            f"{output}/quarantine",
        )
        return write_table(deduplicate_links(checked_df), f"{output}/links")


def clean_links(
    spark: SparkSession, links: str, dump: str, output: str, dialect: str = CSV
) -> DataFrame:
    """Repair padded ids, normalise category spellings and deduplicate the links in link files.

    In addition to the tables from :func:`clean_link_table`, writes the cleaned links to ``csv``
    under ``output`` for use as input to other commands.
    """
    parsed_df = parse_link_lines(read_lines(spark, links), dialect)
    cleaned_df = clean_link_table(parsed_df, Dump.read(spark, dump).pages(), output)
    escaped_cols = (
        replace(name, lit('"'), lit('""')) for name in ("doc_id", "category")
    )
    cleaned_df.select(format_string('"%s","%s"', *escaped_cols)).write.text(
        f"{output}/csv"
    )
    return cleaned_df


def validate_lines(lines_df: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Write and return a validation report for ``(dump_file, line)`` rows.

    With ``strict``, raises :class:`MalformedLineError` after writing the report if any line is
    malformed. The error message identifies the line.
    """
    files.validate_output_paths(lines_df.sparkSession, output)
    report_df = write_table(dump_report(lines_df), output)
    if strict and not report_df.where(~col("passed")).isEmpty():
        malformed_df = lines_df.where(markup.line_kind(col("line")) == markup.MALFORMED)
        first_bad_row = malformed_df.orderBy(*lines_df.columns).first()
        details = ", ".join(
            f"{name}={value!r}" for name, value in first_bad_row.asDict().items()
        )
        raise MalformedLineError(f"malformed page line: {details}")
    return report_df


def validate_dump(
    spark: SparkSession, dump: str, output: str, strict: bool = False
) -> DataFrame:
    """Report non-page, malformed, truncated, wordless and duplicate lines for each dump file."""
    return validate_lines(read_lines(spark, dump), output, strict)
