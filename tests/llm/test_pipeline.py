"""Integration tests for the corpus pipeline. The corpus and its email address are synthetic."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from lexivote.llm.__main__ import main
from lexivote.llm.queries import KEY_SETTING
from tests.llm.samples import (
    preserves_conflicting_columns,
    random_text,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_affects_only_its_target_rows(spark):
    rng = random.Random(1)
    clean_texts = [random_text(rng, 200, "abcdef") for _ in range(20)] + [
        random_text(rng, 50_000, "abcdef")
    ]
    unique_text = random_text(rng, 200, "abcdef")
    pii_text = f"{random_text(rng, 100, 'abcdef')} fae@bed.example"
    dirty_texts = {
        30: None,
        31: "",
        32: "12 34",
        33: random_text(rng, 50, "абвгд"),
        34: f"{clean_texts[0]} cab",
        35: f"{unique_text} {' '.join(clean_texts[1].split()[:60])}",
        36: " ".join(clean_texts[2].split()[50:90]),
        None: pii_text,
    }
    rows = [(i, text, "xx", "s", len(text)) for i, text in enumerate(clean_texts)]
    rows += [rows[3], *((i, text, None, None, None) for i, text in dirty_texts.items())]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "score", "n_words", "n_replaced"
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    results = []
    for _, stage in cleaning_stages:
        result = stage(spark, docs, "")
        assert result.dtypes == docs.dtypes
        results.append(result.collect())
        assert preserves_conflicting_columns(results[-1])
        assert set(rows[: len(clean_texts)]) <= {row[:5] for row in results[-1]}
        docs = spark.createDataFrame(results[-1], docs.schema)
    language_filtered, near_deduped, span_deduped, pseudonymised = (
        {row.doc_id: row for row in result if row.doc_id in dirty_texts}
        for result in results
    )
    assert set(language_filtered) == {34, 35, 36, None} and set(near_deduped) == {
        35,
        36,
        None,
    }
    assert [len(result) - len(clean_texts) for result in results] == [5, 3, 2, 2]
    assert (
        span_deduped[35].text,
        span_deduped[35].n_chars,
        span_deduped[None].text,
    ) == (unique_text, len(unique_text), pii_text)
    assert "fae@bed" not in pseudonymised[None].text and pseudonymised[
        None
    ].n_chars == len(pii_text)
    assert {row.doc_id for row in pack(spark, docs, "").collect()} == {
        *range(21),
        35,
        None,
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_null_empty_long_and_duplicate_rows(spark, name, stage):
    rng = random.Random(2)
    long_text = random_text(rng, 60_000)
    duplicate_text = random_text(rng, 100)
    blank_rows = [
        (1, None, None, None, None),
        (2, "", "xx", "s", 0),
        (None, " \n", "xx", None, 2),
    ]
    text_rows = [
        (3, long_text, "xx", "s", len(long_text)),
        *[(4, duplicate_text, "xx", "s", None)] * 2,
    ]
    docs = add_conflicting_columns(
        spark.createDataFrame(blank_rows + text_rows, DOCUMENTS_SCHEMA),
        "fits",
        "names",
        "length",
    )
    actual = stage(spark, docs, "").collect()
    if name == "packing":
        token_counts = {row.doc_id: row.doc_tokens for row in actual}
        packed_counts = {
            i: sum(row.length for row in actual if row.doc_id == i)
            for i in token_counts
        }
        assert packed_counts == {
            1: 1,
            2: 1,
            None: token_counts[None],
            3: token_counts[3],
            4: 2 * token_counts[4],
        }
    else:
        expected = {
            "language_id": text_rows,
            "near_dedup": blank_rows + text_rows[:-1],
        }.get(name, blank_rows + text_rows)
        assert sorted((row[:5] for row in actual), key=str) == sorted(expected, key=str)
        assert preserves_conflicting_columns(actual)


def test_cli_requires_key_to_generate_surrogates():
    for entry_point, query_args in (corpus_pipeline.main, []), (
        main,
        ["personal_data_surrogates"],
    ):
        with pytest.raises(SystemExit):
            entry_point([*query_args, "data", "output"])


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_end_to_end_run_retains_most_documents_and_packs_all_their_tokens(
    spark, small_dir, tmp_path
):
    (tmp_path / "key").write_text("a key that is made up for the test\n")
    corpus_pipeline.main(
        [small_dir, str(tmp_path / "out"), "--key-file", str(tmp_path / "key")]
    )
    spark.conf.unset(KEY_SETTING)
    sequences = spark.read.parquet(str(tmp_path / "out"))
    doc_totals = sequences.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert 160 < len(doc_totals) < 200 and all(row[1] == row[2] for row in doc_totals)


def test_cli_runs_single_query_by_name(spark, small_dir, tmp_path):
    main(["licence_scan", small_dir, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 200
