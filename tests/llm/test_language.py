"""Test language ID on held-out data, against exact n-gram sets, and on synthetic languages."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from itertools import accumulate

import pytest

from lexivote.llm import language, queries
from lexivote.llm.language import (
    LanguageBloomFilters,
    NgramSelectionRule,
    drop_unknown_languages,
)
from tests.conftest import get_data_dir
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    corpus,
    preserves_conflicting_columns,
    random_text,
    table,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


def test_held_out_accuracy(spark, medium_dir):
    true_langs = dict(table(medium_dir, "documents", "doc_id", "lang"))
    predictions = queries.language_predictions(spark, medium_dir).collect()
    assert len(predictions) == len(true_langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    is_correct = [
        row.lang_pred == true_langs[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) >= 0.97


def test_handles_more_than_eight_languages_and_edge_case_rows(spark):
    rng = random.Random(1)
    alphabets = {
        f"l{n:02}": "".join(chr(0x4E00 + 3 * n + i) for i in range(3))
        for n in range(19)
    }
    rows = [
        (random_text(rng, 400, alphabet), lang) for lang, alphabet in alphabets.items()
    ]
    rows += [rows[5], (None, "null"), ("abc", None), ("", "l00x")]
    model = LanguageBloomFilters.fit(spark.createDataFrame(rows, LABELLED_SCHEMA))
    expected = {
        random_text(rng, 10, alphabet): lang for lang, alphabet in alphabets.items()
    }
    expected[random_text(rng, 150_000, alphabets["l18"])] = "l18"
    for text in EDGE_CASE_TEXTS:
        expected[text] = "l05" if any(map(str.isalpha, text or "")) else "und"
    docs_df = corpus(spark, [(None, text) for text in expected] * 2)
    predictions = model.identify(
        add_conflicting_columns(docs_df, "score", "lang")
    ).collect()
    assert len(predictions) == 2 * len(expected) and preserves_conflicting_columns(
        predictions
    )
    for row in predictions:
        assert row.lang_pred == expected[row.text]
        assert row.score == 0 if row.text in EDGE_CASE_TEXTS else row.score > 0.8


def test_scores_are_corrected_for_bloom_filter_false_positives(spark):
    rng = random.Random(2)
    rows = [(random_text(rng, 250), "crowded"), (random_text(rng, 8, "wxyz"), "sparse")]
    model = LanguageBloomFilters.fit(
        spark.createDataFrame(rows, LABELLED_SCHEMA), slot_bits=13
    )
    assert model.false_positive_rates[0, 0] > 0.3
    texts = [random_text(rng, 3000, "wxyz"), random_text(rng, 3000, "абвгдежзик")]
    known, unknown = model.identify(corpus(spark, enumerate(texts))).collect()
    assert (
        known.lang_pred == "sparse" and known.score < model.false_positive_rates[0, 0]
    )
    assert unknown.score == pytest.approx(0, abs=0.05)


def test_empty_training_set_predicts_undetermined(spark):
    model = LanguageBloomFilters.fit(spark.createDataFrame([], LABELLED_SCHEMA))
    assert model.identify(corpus(spark, [(1, "word")])).first()[2:] == ("und", 0, False)
    assert model.identify(corpus(spark, [])).collect() == []


def ngrams(text: str) -> list[str]:
    padded = f" {' '.join(re.findall('[a-z]+', text.lower()))} "
    all_ngrams = (
        padded[i : i + n] for n in range(1, 6) for i in range(len(padded) - n + 1)
    )
    return [ngram for ngram in all_ngrams if ngram != " "]


def exact_ngram_sets(rows: list[tuple], rule: NgramSelectionRule) -> dict[str, set]:
    counts_by_lang, frequent_by_lang = {}, {}
    for text, lang in rows:
        counts_by_lang.setdefault(lang, Counter()).update(ngrams(text))
    for lang, counts in counts_by_lang.items():
        counts_desc = sorted(counts.values(), reverse=True)
        coverage_target = rule.coverage * counts.total()
        min_count = next(
            n
            for n, cumulative in zip(counts_desc, accumulate(counts_desc))
            if cumulative >= coverage_target
        )
        frequent_by_lang[lang] = Counter(
            {ngram: n for ngram, n in counts.items() if n >= min_count}
        )
    totals = {lang: counts.total() for lang, counts in counts_by_lang.items()}

    def meets_min_ratio(lang: str, ngram: str) -> bool:
        frequencies = {
            other: counts[ngram] / totals[other]
            for other, counts in frequent_by_lang.items()
        }
        return frequencies[lang] >= rule.min_ratio * max(frequencies.values())

    return {
        lang: {ngram for ngram in counts if meets_min_ratio(lang, ngram)}
        for lang, counts in frequent_by_lang.items()
    }


def test_scores_match_exact_ngram_sets(spark, monkeypatch):
    monkeypatch.setattr(language, "_PRIOR_NGRAMS", 0)
    rng = random.Random(3)
    rule = NgramSelectionRule(coverage=0.8)
    alphabets = {"one": "aaaaaabbcdef", "two": "abcdddddeeff", "three": "abcdefghhhh"}
    rows = [
        (random_text(rng, 300, alphabet), lang)
        for lang, alphabet in alphabets.items()
        for _ in range(5)
    ]
    ngram_sets = exact_ngram_sets(rows, rule)
    texts = [
        f"{random_text(rng, n, alphabet).title()}, 7!"
        for n in (1, 5, 80)
        for alphabet in alphabets.values()
    ]
    model = LanguageBloomFilters.fit(spark.createDataFrame(rows, LABELLED_SCHEMA), rule)
    for row in model.identify(corpus(spark, enumerate(texts))).collect():
        doc_ngrams = ngrams(row.text)
        hit_rates = {
            lang: sum(ngram in ngram_sets[lang] for ngram in doc_ngrams)
            / len(doc_ngrams)
            for lang in ngram_sets
        }
        assert row.score == pytest.approx(max(hit_rates.values()), abs=1e-6)
        assert hit_rates[row.lang_pred] == max(hit_rates.values())


@pytest.mark.parametrize("n_docs", [500, 20_000])
def test_keeps_large_alphabet_language_and_drops_junk_at_any_corpus_size(spark, n_docs):
    rng = random.Random(4)
    han_chars = [chr(0x4E00 + n) for n in range(3000)]
    lexicon = [
        "".join(rng.choices(han_chars, k=rng.randint(1, 3))) for _ in range(20_000)
    ]
    zipf_weights = list(accumulate(1 / rank for rank in range(1, len(lexicon) + 1)))
    doc_lengths = rng.choices(range(20, 200), k=n_docs)
    rows = [
        ("".join(rng.choices(lexicon, cum_weights=zipf_weights, k=n)), "zh", "zh")
        for n in doc_lengths
    ]
    rows += [(random_text(rng, 100, "abcdef"), "xx", "xx") for _ in range(300)]
    junk_texts = [random_text(rng, 60, "abcdefghijklmnopqrstuvwxyz") for _ in range(5)]
    rows += [(text, "xx", "junk") for text in junk_texts]
    rows += [
        (random_text(rng, 60, alphabet), None, "junk")
        for alphabet in [han_chars, "абвгд"] * 5
    ]
    docs_df = spark.createDataFrame(rows, f"{LABELLED_SCHEMA}, truth string")
    retained_counts = dict(
        drop_unknown_languages(docs_df).groupBy("truth").count().collect()
    )
    assert retained_counts.pop("zh") >= 0.99 * n_docs and retained_counts == {"xx": 300}


def test_keeps_all_documents_labelled_high_quality(spark):
    docs_df, labels_df = (
        queries.read(spark, get_data_dir("sf0.1"), n) for n in ("documents", "labels")
    )
    high_quality_df = labels_df.where("quality = 1")
    assert (
        high_quality_df.join(
            drop_unknown_languages(docs_df), "doc_id", "left_anti"
        ).collect()
        == []
    )


def test_noisy_labels_do_not_drop_labelled_documents(spark):
    rng = random.Random(5)
    labels = ["xx"] * 200 + [f"typo {n:03}" for n in range(700)]
    rows = [(random_text(rng, 40, "abcdef"), label) for label in labels] + [
        ("где кот", "very rare")
    ]
    docs_df = spark.createDataFrame([*rows, ("какой-то", None)], LABELLED_SCHEMA)
    model = LanguageBloomFilters.fit(docs_df)
    assert model.languages == ("xx", *labels[200:711]) and model.masks.nbytes <= 2**25
    assert (
        model.identify(corpus(spark, [(1, random_text(rng, 40, "abcdef"))]))
        .first()
        .lang_pred
        == "xx"
    )
    assert sorted(drop_unknown_languages(docs_df).collect()) == sorted(rows)


def test_raises_when_no_usable_text_is_labelled(spark):
    with pytest.raises(ValueError, match="label"):
        drop_unknown_languages(
            spark.createDataFrame([("word", None), ("12", "xx")], LABELLED_SCHEMA)
        )
