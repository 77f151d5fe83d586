"""End-to-end tests for the CLI and its jobs, using real input and output files."""

from __future__ import annotations

import datetime
import json
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from lexivote.cli import main
from lexivote.jobs.daily import read_predictions
from lexivote.streaming.corpus import IncrementalDictionaryJob
from tests.checks import (
    Stopped,
    list_file_mtimes,
    physical_plan,
    rows,
    stop_before_commit,
)
from tests.corpora import (
    EXAMPLE_LINES,
    EXAMPLE_LINKS,
    EXAMPLE_TEXTS,
    at,
    make_page_line,
    write_lines,
    write_table,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(*arguments):
    return main(list(map(str, arguments)))


def read_report(report_dir, *fields):
    """Return the given fields of each report row in file order. Expects exactly one part file."""
    (part_file,) = report_dir.glob("part-*")
    return [
        tuple(json.loads(line)[f] for f in fields)
        for line in part_file.read_text().splitlines()
    ]


def read_saved_rows(table_dir, *columns):
    return sorted(
        zip(*pq.read_table(table_dir, columns=list(columns)).to_pydict().values())
    )


@pytest.fixture(scope="module")
def given(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("given")
    requests = [
        (n, at(12 * n), at(12 * n), text) for n, text in enumerate(EXAMPLE_TEXTS)
    ]
    page_edits = [
        (1, at(1), at(1), "6", "put", "yak " * 5),
        (2, at(1), at(1), "1", "delete", None),
    ]
    link_edits = [(1, at(1), at(1), "1", "Games", "remove")]
    paths = SimpleNamespace(
        dump=write_lines(input_dir / "dump.txt", EXAMPLE_LINES),
        links=write_lines(
            input_dir / "links.csv", [f'"{i}","{name}"' for i, name in EXAMPLE_LINKS]
        ),
        texts=write_table(
            input_dir / "texts", "query_texts", list(enumerate(EXAMPLE_TEXTS, 1))
        ),
        requests=input_dir / "requests",
        page_edits=input_dir / "page_edits",
        link_edits=input_dir / "link_edits",
        model=input_dir / "model",
    )
    write_table(paths.requests / "1.parquet", "query_requests", requests * 2)
    write_table(paths.page_edits / "1.parquet", "page_edits", page_edits)
    write_table(paths.link_edits / "1.parquet", "link_edits", link_edits)
    assert run("fit-model", paths.links, paths.dump, paths.model, "--size", 6) == 0
    return paths


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["unknown"],
        ["report-dictionary", "dump", "top"],
        ["preview-vectors", "dump", "tf", "tfidf", "extra"],
        ["load-days", "model", "requests", "table", "--days", "yesterday"],
        ["run-query", "unknown", "data", "output"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments)
    assert exc_info.value.code == 2


def test_rejects_invalid_paths_before_writing(given, tmp_path, capsys):
    new_path = tmp_path / "new"
    other_path = tmp_path / "other"
    error_cases = [
        (["report-dictionary", given.dump, new_path, tmp_path], "already exists"),
        (["report-dictionary", given.dump, new_path, f"{new_path}/"], "must differ"),
        (["preview-vectors", given.dump, new_path, tmp_path], "already exists"),
        (
            ["categorize-texts", given.links, given.dump, new_path, other_path],
            "3 output paths",
        ),
        (
            [
                "categorize-texts",
                given.links,
                given.dump,
                new_path,
                other_path,
                tmp_path,
            ],
            "already exists",
        ),
        (
            ["categorize-table", given.links, given.dump, given.texts, tmp_path],
            "already exists",
        ),
        (["ingest-pages", tmp_path / "missing", new_path], "does not exist"),
    ]
    for arguments, message in error_cases:
        assert run(*arguments) == 1
        assert message in capsys.readouterr().err
    assert list_file_mtimes(tmp_path) == []


def test_dictionary_reports_are_single_files_in_rank_order(given, tmp_path):
    top, tail = tmp_path / "top", tmp_path / "tail"
    assert run("report-dictionary", given.dump, top, tail, "--size", 3) == 0
    assert read_report(top, "word", "cnt") == [("city", 4), ("the", 4), ("team", 3)]
    assert read_report(tail, "word", "pos") == [("team", 2), ("the", 1), ("city", 0)]


def test_writes_one_report_per_text(given, tmp_path):
    outputs = tmp_path / "known", tmp_path / "unknown"
    options = ["--k", 3, "--samples", "ball goal", "42"]
    assert run("categorize-texts", given.links, given.dump, *outputs, *options) == 0
    assert read_report(outputs[0], "category", "votes") == [("Sports", 2), ("Games", 1)]
    assert read_report(outputs[1]) == []


def test_ingest_loads_or_quarantines_every_line(tmp_path):
    dump = write_lines(
        tmp_path / "dump.txt", [make_page_line(1, "text"), "", "video url=x"]
    )
    assert run("ingest-pages", dump, tmp_path / "pages") == 0
    assert read_saved_rows(tmp_path / "pages/pages", "doc_id", "body") == [
        ("1", "text")
    ]
    quarantined = read_saved_rows(tmp_path / "pages/quarantine", "line", "reason")
    assert quarantined == [("", "not_page"), ("video url=x", "malformed")]
    assert read_saved_rows(tmp_path / "pages/summary", "n_lines", "n_pages") == [(3, 1)]

    links = write_lines(tmp_path / "links.csv", ['"1","open', '"2","A"'])
    assert run("ingest-links", links, tmp_path / "links") == 0
    assert read_saved_rows(tmp_path / "links/links", "doc_id", "category") == [
        ("2", "A")
    ]
    assert read_saved_rows(tmp_path / "links/quarantine", "line") == [('"1","open',)]


def test_strict_validation_reports_malformed_line(given, tmp_path, capsys):
    assert run("validate-dump", given.dump, tmp_path / "clean", "--strict") == 0
    malformed_dump = write_lines(
        tmp_path / "broken.txt", [make_page_line(1, "text"), "video url=x"]
    )
    assert run("validate-dump", malformed_dump, tmp_path / "report", "--strict") == 1
    message = capsys.readouterr().err
    assert "broken.txt" in message and "video url=x" in message
    assert read_saved_rows(tmp_path / "report", "n_malformed", "passed") == [(1, False)]


def test_index_supports_predicate_pushdown_on_word(spark, given, tmp_path):
    assert run("export-vectors", given.dump, tmp_path / "index", "--form", "index") == 0
    blocks_df = spark.read.parquet(str(tmp_path / "index")).where("word = 'goal'")
    assert "EqualTo(word,goal)" in physical_plan(blocks_df)
    assert rows(blocks_df, "block_no", "doc_ids") == [(0, ["1", "2"])]


def test_daily_load_is_idempotent_and_backfills_missing_days(spark, given, tmp_path):
    table_dir = tmp_path / "predictions"
    load_args = ["load-days", given.model, given.requests, table_dir, "--k", 1]
    first_day = datetime.date(2025, 3, 8)
    second_day = datetime.date(2025, 3, 9)
    expected = [
        (0, "Games", first_day),
        (1, "Places", first_day),
        (3, "Games", second_day),
    ]

    def read_committed_rows():
        return rows(
            read_predictions(spark, str(table_dir)),
            "request_id",
            "category",
            "received_day",
        )

    assert run(*load_args, "--days", first_day) == 0
    assert read_committed_rows() == expected[:2]
    mtimes_before = list_file_mtimes(table_dir)
    with stop_before_commit("predictions"), pytest.raises(Stopped):
        run(*load_args)
    assert (
        list(table_dir.glob(f"*/day={second_day}/*.parquet"))
        and read_committed_rows() == expected[:2]
    )
    assert run(*load_args) == run(*load_args, "--days", first_day, second_day) == 0
    assert read_committed_rows() == expected
    assert (
        set(mtimes_before) < set(list_file_mtimes(table_dir))
        and len(list(table_dir.glob(f"*/day={first_day}"))) == 1
    )
    assert rows(
        read_predictions(spark, str(table_dir), [second_day]), "request_id"
    ) == [(3,)]


def test_relate_pages_applies_edits_idempotently(given, tmp_path):
    relate_args = [
        "relate-pages",
        given.model,
        tmp_path / "graph",
        "--edits",
        given.page_edits,
    ]
    assert (
        run(*relate_args)
        == run("export-table", "related", tmp_path / "graph", tmp_path / "out")
        == 0
    )
    assert {
        doc_id for row in read_saved_rows(tmp_path / "out", "doc_id") for doc_id in row
    } == set("234")
    mtimes_before = list_file_mtimes(tmp_path)
    assert run(*relate_args) == 0 and list_file_mtimes(tmp_path) == mtimes_before


def test_pages_are_related_only_within_their_categories(given, tmp_path):
    relate_args = ["relate-in-categories", given.model, tmp_path / "out"]
    assert run(*relate_args) == 0
    actual = read_saved_rows(tmp_path / "out", "doc_id", "related_id", "category")
    links = {(str(doc_id), name) for doc_id, name in EXAMPLE_LINKS}
    assert actual and all(
        a != b and {(a, name), (b, name)} <= links for a, b, name in actual
    )
    assert run(*relate_args) == 1


@pytest.mark.parametrize(
    ("command", "answer"),
    [("relate-nearly", "related_id"), ("categorize-pages", "category")],
)
def test_approximate_search_is_exact_for_single_cell(given, tmp_path, command, answer):
    approx_dir = tmp_path / "near"
    exact_dir = tmp_path / "exact"
    assert (
        run(command, given.model, approx_dir)
        == run(command, given.model, exact_dir, "--recall", 1)
        == 0
    )
    assert (
        read_saved_rows(approx_dir, "doc_id", "rank", answer)
        == read_saved_rows(exact_dir, "doc_id", "rank", answer)
        != []
    )
    assert run(command, given.model, approx_dir) == 1
    assert run(command, given.model, tmp_path / "none", "--recall", 0) == 1


def test_incremental_dump_files_are_counted_exactly_once(spark, tmp_path):
    dump = tmp_path / "dump"
    batches = [
        [make_page_line(1, "ball"), "stray"],
        [make_page_line(1, "ball"), make_page_line("", "ball")],
    ]
    for i, lines in enumerate(batches):
        write_lines(dump / f"{i}.txt", lines)
        assert (
            run("summarize-dump", dump, tmp_path / "store", tmp_path / f"idf_{i}") == 0
        )
        assert run("follow-dump", dump, tmp_path / "stream") == 0
    ((word, est_df, est_idf),) = read_saved_rows(
        tmp_path / "idf_1", "word", "est_df", "est_idf"
    )
    exact_dictionary = IncrementalDictionaryJob.read(spark, str(tmp_path / "stream"))
    assert (word, est_df) == ("ball", 2)
    assert rows(exact_dictionary) == [("ball", 0, 3, 2, est_idf)]


@pytest.mark.parametrize(
    ("command", "feed", "kind", "column", "expected"),
    [
        ("answer-requests", "requests", "answers", "request_id", {0, 1, 2, 3}),
        ("count-demand", "requests", "demand", "category", {"Games", "Places"}),
        ("watch-unknown-words", "requests", "unknown-words", "n_unknown", {0, 1}),
        ("follow-page-edits", "page_edits", "vectors", "doc_id", {"2", "3", "4"}),
        (
            "follow-link-edits",
            "link_edits",
            "centroids",
            "category",
            {"Sports", "Places"},
        ),
    ],
)
def test_streaming_jobs_run_from_saved_model(
    given, tmp_path, command, feed, kind, column, expected
):
    assert run(command, given.model, getattr(given, feed), tmp_path / "kept") == 0
    assert run("export-table", kind, tmp_path / "kept", tmp_path / "plain") == 0
    assert {
        value for (value,) in read_saved_rows(tmp_path / "plain", column)
    } == expected


def test_runs_query_by_name(odd_dir, tmp_path):
    assert run("run-query", "largest_categories", odd_dir, tmp_path / "largest") == 0
    assert read_saved_rows(tmp_path / "largest", "rank", "category")[0] == (1, "Upkeep")
