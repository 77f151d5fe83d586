"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are bit-sliced, with one bit per language in every slot, so three lookups and two ANDs
return all the languages that contain an n-gram. The predicted language is the one with the most
hits after subtracting its filter's expected false positives.

The expected hit rate depends on the language: in a script with thousands of characters, most long
n-grams are too rare to be in any filter. The acceptance threshold is therefore calibrated per
language on held-out rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    median,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from lexivote.llm import texts
from lexivote.llm.rows import Columns, with_arrow_columns, iter_task_slices
from lexivote.plans.lineage import materialize, share

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Filter bank for each n-gram order. Short n-grams repeat so often in a text that a single false
# positive would distort the score, so they get a separate bank, which stays nearly empty.
_BANK_BY_NGRAM_ORDER = {1: 1, 2: 1, 3: 0, 4: 0, 5: 0}
_MAX_BANK_BYTES = 1 << 24
_FOLDS = 5
# Smoothing added to each language's total, so a label with little text cannot dominate an n-gram.
_PRIOR_NGRAMS = 500_000
# Odd multipliers of the three multiply-shift hashes, kept below 2**31 to avoid overflow in Spark.
_PROBE_MULTIPLIERS = (0x2545F491, 0x5851F42D, 0x7FEB352D)
_MAX_BUFFERED_COUNTS = 2_000_000
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class NgramSelectionRule:
    """Criteria for selecting the n-grams in a language's filter.

    The most frequent n-grams are selected until they account for ``coverage`` of the language's
    text, provided they occur at least ``min_count`` times and number at most ``max_ngrams``. An
    n-gram is excluded if its relative frequency is below ``min_ratio`` times that in another
    language, as is typical of foreign quotations.
    """

    coverage: float = 0.995
    min_count: int = 1
    max_ngrams: int = 500_000
    min_ratio: float = 0.25


def _normalize_letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalise texts to lowercase words separated by single spaces.

    Return the code points, the text offsets and a mask of the texts that contain a letter.
    """
    code_points, offsets = texts.to_code_points(column, lower=True)
    is_letter = np.strings.isalpha(
        np.arange(code_points.max() + 1, dtype=np.uint32).view("<U1")
    )
    # These Unicode blocks also contain combining accents and vowel signs, which are part of words.
    is_word_char = is_letter.copy()
    is_word_char[0x300:0x2000] = True
    in_word = is_word_char[code_points]
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[offsets[:-1]] = True
    lengths = np.diff(offsets) - texts.count_per_segment(~keep_mask, offsets)
    has_letter = np.logical_or.reduceat(is_letter[code_points], offsets[:-1])
    return (
        np.where(in_word, code_points, np.uint32(0x20))[keep_mask],
        texts.lengths_to_offsets(lengths),
        has_letter,
    )


def _hash_ngrams(
    code_points: np.ndarray, offsets: np.ndarray, tags: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the bank, n-gram hashes and their texts' tags per order, skipping space unigrams."""
    char_tags = np.repeat(tags, np.diff(offsets))
    for order, bank in _BANK_BY_NGRAM_ORDER.items():
        is_valid = (
            texts.valid_window_mask(offsets, order)
            if order > 1
            else code_points != 0x20
        )
        yield bank, texts.rolling_hash(code_points, order)[is_valid], char_tags[
            : len(is_valid)
        ][is_valid]


def _summed(counts: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(counts)
        .group_by("key", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return totals.rename_columns({"n_sum": "n"})


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's n-grams before the shuffle. ``key`` packs language, bank and hash."""
    counts: list[pa.Table] = []
    for chunk in iter_task_slices(batch.to_struct_array() for batch in batches):
        code_points, offsets, _ = _normalize_letters(chunk.field("text"))
        for bank, hashes, tags in _hash_ngrams(
            code_points, offsets, chunk.field("language").to_numpy() << 33
        ):
            keys = np.sort(tags | hashes)
            run_starts = np.flatnonzero(texts.run_start_mask(keys))
            run_lengths = np.diff(run_starts, append=len(keys))
            counts.append(
                pa.table({"key": keys[run_starts] | bank << 32, "n": run_lengths})
            )
        if sum(map(len, counts)) > _MAX_BUFFERED_COUNTS:
            counts = [_summed(counts)]
            if len(counts[0]) > _MAX_BUFFERED_COUNTS // 2:
                yield from counts.pop().to_batches()
    if counts:
        yield from _summed(counts).to_batches()


def _select_ngrams(counts: DataFrame, rule: NgramSelectionRule) -> DataFrame:
    """Select the n-grams for each language's filter."""
    histogram = (
        counts.groupBy("language", "n").count().withColumn("mass", expr("n * count"))
    )
    language_window = Window.partitionBy("language")
    cumulative_window = language_window.orderBy(desc("n"))
    # One row per language, so small enough to broadcast.
    cutoffs = (
        histogram.withColumns(
            {
                "total": F.sum("mass").over(language_window),
                "covered": F.sum("mass").over(cumulative_window) - col("mass"),
                "size": F.sum("count").over(cumulative_window),
            }
        )
        .where(
            (col("covered") < rule.coverage * col("total"))
            & (col("n") >= rule.min_count)
        )
        .where(col("size") <= rule.max_ngrams)
        .groupBy("language", "total")
        .agg(F.min("n").alias("least"))
    )
    smoothed_freq = col("n") / (col("total") + _PRIOR_NGRAMS)
    return (
        counts.join(broadcast(cutoffs), "language")
        .where(col("n") >= col("least"))
        .withColumn("highest", F.max(smoothed_freq).over(Window.partitionBy("ngram")))
        .where(col("n") / col("total") >= rule.min_ratio * col("highest"))
    )


def _build_bloom_filters(
    ngrams: DataFrame, n_languages: int, slot_bits: int
) -> np.ndarray:
    """Build each language's filters in Spark as 64-bit words, collecting at most one row each."""
    products = (
        col("ngram") % 2**32 * multiplier % 2**32 for multiplier in _PROBE_MULTIPLIERS
    )
    slots = explode(
        array(*(shiftright(product, 32 - slot_bits) for product in products))
    )
    nonzero_words = (
        ngrams.select(
            "language", shiftright("ngram", 32).alias("bank"), slots.alias("slot")
        )
        .groupBy("language", "bank", shiftright("slot", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
        .toArrow()
    )
    *indices, bits = (column.to_numpy() for column in nonzero_words.columns)
    words = np.zeros((n_languages, 2, 1 << slot_bits - 6), "<i8")
    words[*indices] = bits
    return words


def _language_index(languages: Sequence[str]) -> Column:
    """Return the 1-based index of ``lang`` in ``languages``, or 0 if it is not listed."""
    return array_position(lit(list(languages)).cast("array<string>"), col("lang"))


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters for a set of languages.

    Bit ``b`` of ``masks[bank, p, slot]`` belongs to language ``8 * p + b``.
    ``false_positive_rates`` has one row per bank. ``typical_scores`` holds each language's median
    score on held-out texts, or 0 if it is uncalibrated.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    typical_scores: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rule: NgramSelectionRule = NgramSelectionRule(),
        slot_bits: int = 22,
    ) -> LanguageBloomFilters:
        """Train the filters on all rows with a non-null ``text`` and ``lang``.

        If there are more than ``MAX_LANGUAGES`` labels, as in a dirty column, only the most
        frequent are used, with ties broken by name. Each filter has ``2**slot_bits`` slots. If the
        masks would exceed 32 MB, both the slot count and the n-gram limit are halved until they fit.
        """
        labelled = docs.where(col("text").isNotNull() & col("lang").isNotNull())
        label_counts = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
        languages = tuple(row[0] for row in label_counts.limit(MAX_LANGUAGES).collect())
        n_planes = -(-len(languages) // 8)
        while n_planes << slot_bits > _MAX_BANK_BYTES:
            slot_bits = slot_bits - 1
            rule = replace(rule, max_ngrams=rule.max_ngrams // 2)
        counts = (
            labelled.select(_language_index(languages) - 1, "text")
            .toDF("language", "text")
            .where(col("language") >= 0)
            .mapInArrow(_count_ngrams, "key bigint, n bigint")
            .groupBy(
                shiftright("key", 33).alias("language"),
                (col("key") % 2**33).alias("ngram"),
            )
            .agg(F.sum("n").alias("n"))
        )
        ngrams = _select_ngrams(materialize(counts), rule)
        masks = np.zeros((2, n_planes, 1 << slot_bits), np.uint8)
        fill_ratios = np.zeros((2, len(languages)))
        for index, words in enumerate(
            _build_bloom_filters(ngrams, len(languages), slot_bits)
        ):
            bits = np.unpackbits(words.view(np.uint8), axis=1, bitorder="little")
            masks[:, index // 8] |= bits << index % 8
            fill_ratios[:, index] = bits.mean(axis=1)
        return cls(
            languages,
            masks,
            fill_ratios ** len(_PROBE_MULTIPLIERS),
            np.zeros(len(languages)),
        )

    def calibrated(self, holdout: DataFrame) -> LanguageBloomFilters:
        """Return a copy with ``typical_scores`` estimated from labelled held-out rows.

        A language's typical score is the median score of its correctly classified rows.
        """
        predictions = self.identify(
            holdout.where(isnotnull("lang")).select("text", "lang")
        )
        correct = predictions.where(
            (col("lang_pred") == col("lang")) & (col("score") > 0)
        )
        medians = dict(
            correct.groupBy("lang").agg(median(F.round("score", 3))).collect()
        )
        typical_scores = np.array(
            [medians.get(language, 0.0) for language in self.languages]
        )
        return replace(self, typical_scores=typical_scores)

    def _shares(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Estimate the n-gram hit rate per text and language, corrected for false positives."""
        n_texts = len(offsets) - 1
        shift = 33 - self.masks.shape[-1].bit_length()
        true_hits = np.zeros((n_texts, len(self.languages)))
        n_ngrams = np.zeros((n_texts, 1))
        for bank, hashes, bin_offsets in _hash_ngrams(
            code_points, offsets, np.arange(n_texts) * 256
        ):
            slots = [
                (hashes * np.uint32(multiplier) >> shift).astype(np.intp)
                for multiplier in _PROBE_MULTIPLIERS
            ]
            popcounts = []
            for plane in self.masks[bank]:
                hit_masks = np.bitwise_and.reduce(
                    [plane.take(probe_slots) for probe_slots in slots]
                )
                histogram = np.bincount(
                    bin_offsets + hit_masks, minlength=n_texts * 256
                ).reshape(n_texts, 256)
                popcounts.append(histogram @ _BITS_OF_BYTE)
            hits = np.hstack(popcounts)[:, : len(self.languages)]
            n_lookups = histogram.sum(axis=1)[:, None]
            fp_rates = self.false_positive_rates[bank]
            true_hits += (hits - n_lookups * fp_rates) / np.maximum(1 - fp_rates, 1e-9)
            n_ngrams += n_lookups
        return np.clip(true_hits / np.maximum(n_ngrams, 1), 0, 1)

    def _predict(self, column: pa.Array, tolerance: float) -> Columns:
        if not self.languages:
            zeros = np.zeros(len(column))
            return {
                "lang_pred": [UNDETERMINED] * len(column),
                "score": zeros,
                "fits": zeros > 0,
            }
        code_points, offsets, has_letter = _normalize_letters(column)
        hit_rates = self._shares(code_points, offsets)
        best_index = hit_rates.argmax(axis=1)
        score = hit_rates.max(axis=1) * has_letter
        typical = self.typical_scores[best_index]
        threshold = (1 - tolerance) * typical - np.sqrt(
            typical * (1 - typical) / np.diff(offsets)
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return {
            "lang_pred": labels.take(
                np.where(has_letter, best_index, len(self.languages))
            ),
            "score": score,
            "fits": score > np.maximum(threshold, 0),
        }

    def identify(self, docs: DataFrame, tolerance: float = 0.4) -> DataFrame:
        """Add ``lang_pred``, ``score`` (the text's n-gram hit rate in that language) and ``fits``.

        ``fits`` is true unless the score is 0, or is below the typical score by more than the
        fraction ``tolerance`` plus one standard error, which is more lenient for short texts. The
        default allows for a long quotation in another language with the same script.

        Only ``text`` is read, so duplicate rows get the same result. Null texts and texts without
        letters get ``und`` with score 0, as do all texts if no language was trained. Ties are
        broken by the most training rows, then by language name.
        """
        shared_model = share(docs.sparkSession, self)
        schema = "lang_pred string, score double, fits boolean"
        return with_arrow_columns(
            docs,
            "text",
            lambda chunk: shared_model.value._predict(chunk, tolerance),
            schema,
        )


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """Train on the ``lang`` labels and drop the texts that match none of the languages.

    Four fifths of the labelled texts train the filters, and the rest calibrate each language's
    threshold. An n-gram must occur at least twice, so that junk does not pass just because it was
    in the training set.

    Null texts and texts without letters are also dropped. A missing or wrong label does not cause a
    text to be dropped. A label too rare to be both trained and calibrated cannot be evaluated, so
    its texts are kept. If texts with letters exist but none is labelled, ``ValueError`` is raised
    instead of dropping them all.
    """
    has_letter = col("text").rlike(r"\p{L}")
    docs_with_letters = docs.where(has_letter)
    if (
        docs_with_letters.where(isnotnull("lang")).isEmpty()
        and not docs_with_letters.isEmpty()
    ):
        raise ValueError("no text has a lang label, so no language can be learned")
    is_holdout = pmod(xxhash64("text"), lit(_FOLDS)) == 0
    model = LanguageBloomFilters.fit(
        docs.where(~is_holdout), NgramSelectionRule(min_count=2)
    )
    model = model.calibrated(docs.where(is_holdout))
    calibrated_langs = [
        name for name, typical in zip(model.languages, model.typical_scores) if typical
    ]
    predictions = model.identify(
        docs_with_letters.select("text", "lang", struct("*").alias("row"))
    )
    return predictions.where(
        col("fits") | (_language_index(calibrated_langs) == 0)
    ).select("row.*")
