"""Command-line interface with one subcommand per job, generated from the job's signature."""

from __future__ import annotations

import argparse
import datetime
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException

from lexivote.jobs import (
    answers,
    categorize,
    daily,
    exports,
    ingest,
    refresh,
    related,
    reports,
    selection,
    summaries,
    upkeep,
)
from lexivote.queries import catalogue
from lexivote.session import build_session
from lexivote.sources.links import DIALECTS
from lexivote.streaming import commands as streams

_JOBS = (
    ingest.validate_dump,
    ingest.ingest_pages,
    ingest.ingest_links,
    ingest.clean_links,
    reports.report_dictionary,
    reports.preview_vectors,
    exports.export_vectors,
    categorize.categorize_texts,
    categorize.categorize_table,
    categorize.fit_model,
    categorize.predict,
    categorize.categorize_pages,
    selection.select_classifier,
    daily.load_days,
    upkeep.update_pages,
    upkeep.update_links,
    refresh.refresh_dictionary,
    related.relate_pages,
    related.relate_in_categories,
    related.relate_nearly,
    answers.revise_answers,
    summaries.summarize_dump,
    streams.follow_dump,
    streams.answer_requests,
    streams.count_demand,
    streams.watch_unknown_words,
    streams.follow_page_edits,
    streams.follow_link_edits,
    streams.export_table,
    catalogue.run_query,
)

# argparse options, keyed by job parameter name.
_ARGUMENTS = {
    "dump": {"help": "text files with one page on each line"},
    "links": {"help": 'text files with one "ID","CATEGORY" pair on each line'},
    "texts": {"help": "Parquet table of query_id and query_text"},
    "samples": {"help": "the texts to categorise", "nargs": "+", "metavar": "TEXT"},
    "requests": {"help": "Parquet files of requests"},
    "edits": {"help": "Parquet files of edits"},
    "page_edits": {"help": "Parquet files of page edits"},
    "link_edits": {"help": "Parquet files of link edits"},
    "model": {"help": "folder of the saved model"},
    "table": {"help": "folder of the stored table"},
    "kind": {"help": "what the table holds", "choices": streams.TABLE_READERS},
    "store": {"help": "folder of the stored statistics"},
    "data_dir": {"help": "folder of Parquet tables"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": catalogue.all_queries(),
        "metavar": "name",
    },
    "output": {"help": "folder for the result"},
    "outputs": {"help": "a new folder for each text", "nargs": "+"},
    "top_output": {"help": "new folder for the commonest words"},
    "tail_output": {"help": "new folder for the last dictionary entries"},
    "tf_output": {"help": "new folder for the TF vectors"},
    "tfidf_output": {"help": "new folder for the TF-IDF vectors"},
    "size": {"help": "words in the dictionary (default %(default)s)", "type": int},
    "k": {"help": "links that vote (default %(default)s)", "type": int},
    "recall": {
        "help": "share of the true neighbours to find (default %(default)s)",
        "type": float,
    },
    "folds": {
        "help": "parts that are held out in turn (default %(default)s)",
        "type": int,
    },
    "dialect": {
        "help": "how to read link lines (default %(default)s)",
        "choices": DIALECTS,
    },
    "form": {
        "help": "layout of the vectors (default %(default)s)",
        "choices": exports.FORMS,
    },
    "strict": {"help": "fail on a malformed line", "action": "store_true"},
    "interval": {"help": 'keep running with a batch this often, such as "1 minute"'},
    "days": {
        "help": "UTC days to load (default all)",
        "nargs": "+",
        "type": datetime.date.fromisoformat,
        "metavar": "YYYY-MM-DD",
    },
}


def _add_arguments(
    subparser: argparse.ArgumentParser, job: Callable[..., object]
) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        options = _ARGUMENTS[parameter.name]
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, **options)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(flag, default=parameter.default, **options)
    subparser.set_defaults(job=job)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        "lexivote", description="Text categorisation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in _JOBS:
        name = job.__name__.replace("_", "-")
        summary = job.__doc__.splitlines()[0]
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=summary), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    try:
        job(build_session(f"lexivote {job.__name__}"), **args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"lexivote: {error}", file=sys.stderr)
        return 1
    return 0
