"""Tests for tokenization and for parsing page and link lines. Malformed lines are synthetic."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql.functions import col

from lexivote.functions.markup import line_kind
from lexivote.functions.scalars import utc_date
from lexivote.functions.text import word_count, words
from lexivote.sources.dump import Dump
from lexivote.sources.links import CSV, SPLIT, read_links
from lexivote.sources.tables import texts_from_list
from tests.checks import rows
from tests.corpora import EDGE_CASE_LINES, make_page_line, write_lines


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame(
        list(enumerate(values)), f"number int, value {data_type}"
    )
    return [value for _, value in rows(df.select("number", column_fn(col("value"))))]


def test_words_are_runs_of_ascii_letters(spark):
    cases = {
        "Don't stop-2day": ["don", "t", "stop", "day"],
        "café für": ["caf", "f", "r"],
        "\u212aelvin İzmir": ["elvin", "zmir"],
        "A a\u00a0A\u2028a_I": ["a", "a", "a", "a", "i"],
        "1234 !!!": [],
        "": [],
        None: [],
    }
    assert evaluate(spark, words, cases) == list(cases.values())
    assert evaluate(spark, word_count, cases) == list(map(len, cases.values()))


def test_line_kind_classifies_page_malformed_and_non_page_lines(spark):
    cases = {
        make_page_line(1, "text"): "page",
        'body first">text id="late" url=': "page",
        "video url=x": "malformed",
        '<doc id="cut" url="u': "malformed",
        '" url= comes first id="x">': "malformed",
        '<doc id=" url="u">the quote is shared</doc>': "malformed",
        '<DOC ID="1" URL="u">text</DOC>': "not_page",
        "": "not_page",
    }
    assert evaluate(spark, line_kind, cases) == list(cases.values())


def test_ids_and_bodies_are_extracted_verbatim(spark, tmp_path):
    cases = {
        make_page_line(" 07", " a|b\t<i>c</i>\u2028d "): (
            " 07",
            " a|b\t<i>c</i>\u2028d ",
        ),
        make_page_line("", "no id"): ("", "no id"),
        '<doc id="cut" url="u">abcdefgh': ("cut", "ab"),
        '<doc id="short" url="u">abc': ("short", ""),
        '<doc id="wide" url="u">ab🌍🌍🌍🌍🌍': ("wide", "a"),
        '<doc id="title" url="u" title="a">b">c</doc>': ("title", 'b">c'),
    }
    dump = Dump.read(spark, write_lines(tmp_path / "dump.txt", list(cases)))
    assert rows(dump.pages()) == sorted(cases.values())


def test_page_and_rejected_counts_sum_to_line_count(spark, tmp_path):
    dump = Dump.read(spark, write_lines(tmp_path / "dump.txt", EDGE_CASE_LINES))
    assert dump.count_lines() == dump.documents().count() == len(EDGE_CASE_LINES)
    assert dump.pages().count() + dump.rejected().count() == len(EDGE_CASE_LINES)


@pytest.mark.parametrize(
    ("dialect", "expected"),
    [
        (CSV, [("2", 'A,_"B"'), ("4", " bare"), ("5", "back\\")]),
        (SPLIT, [("2", "A"), ("3", "unclosed"), ("4", " bare"), ("5", "back\\")]),
    ],
)
def test_read_links_parses_each_dialect(spark, tmp_path, dialect, expected):
    lines = ['"1"', "", '"2","A,_""B"""', '"3","unclosed']
    lines += ["4, bare,extra", '"5","back\\"', '"6",""']
    assert (
        rows(read_links(spark, write_lines(tmp_path / "links.csv", lines), dialect))
        == expected
    )


def test_read_links_rejects_unknown_dialect(spark, tmp_path):
    with pytest.raises(ValueError, match="dialect"):
        read_links(spark, write_lines(tmp_path / "links.csv", []), "tabs")


def test_texts_from_list_assigns_one_based_ids(spark):
    assert rows(texts_from_list(spark, ["a", "b's"])) == [(1, "a"), (2, "b's")]
    assert rows(texts_from_list(spark, [])) == []


def test_utc_date_extracts_date_in_utc(spark):
    iso_strings = [
        "2025-03-09T00:00:00Z",
        "2025-03-09T23:59:59.999999Z",
        "1969-12-31T23:59:59.5Z",
    ]
    timestamps = list(map(datetime.datetime.fromisoformat, iso_strings))
    assert evaluate(spark, utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
