"""Run one of the training-data queries on a folder of Parquet tables and save its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from lexivote.llm import queries
from lexivote.session import build_session
from lexivote.sources import files
from lexivote.sources.sinks import write_table

QUERIES = (
    queries.substring_dedup,
    queries.near_duplicate_components,
    queries.quality_verdicts,
    queries.language_predictions,
    queries.personal_data_surrogates,
    queries.licence_scan,
    queries.nearest_embeddings,
    queries.piece_encoding,
    queries.power_of_two_packing,
    queries.maximal_chats,
    queries.exact_duplicates,
    queries.whitened_embeddings,
    queries.filter_interactions,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser("python -m lexivote.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that does not exist yet")
    parser.add_argument(
        "--key-file", help="holds the secret from which surrogates are drawn"
    )
    args = parser.parse_args(arguments)
    if (
        queries_by_name[args.query] is queries.personal_data_surrogates
        and not args.key_file
    ):
        parser.error(f"{args.query} needs --key-file")
    spark = build_session(f"lexivote {args.query}")
    if args.key_file:
        queries.load_surrogate_key(spark, args.key_file)
    files.validate_output_paths(spark, args.output)
    write_table(queries_by_name[args.query](spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
