"""Encode a slice of texts as token ids while minimising calls into ``tokenizers``."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lexivote.llm import texts
from lexivote.llm.rows import iter_slices
from lexivote.llm.texts import TokenizedTexts
from lexivote.llm.word_cache import WordCache

_LETTERS = "".join(
    filter(str.isalpha, map(chr, chain(range(0x80), range(0xC0, 0x100))))
)
_PUNCTUATION = ".,:;!?#$%&*"
_PROBE_TEXT = (
    f" It's 12,5%\tof  a\r\nword.\vÜber (all)\f etc. {_LETTERS}{_PUNCTUATION} "
)
_CHUNK_BYTES = 1 << 12
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def _encode_with_tokenizer(tokenizer: Tokenizer, strings: pa.Array) -> pa.ListArray:
    raw_texts = strings.cast(pa.binary()).fill_null(b"").to_pylist()
    encode = partial(tokenizer.encode, add_special_tokens=False)
    return pa.array(
        [encode(text.decode(errors="replace")).ids for text in raw_texts],
        _TOKEN_IDS_TYPE,
    )


def _encode_with_model(
    tokenizer: Tokenizer, spelling: dict[int, str], runs: pa.Array
) -> pa.ListArray:
    ids, lengths = [], []
    for chunk in iter_slices([runs], _CHUNK_BYTES):
        normalised = (
            b" ".join(chunk.to_numpy(zero_copy_only=False)).decode().translate(spelling)
        )
        tokens = list(map(tokenizer.model.tokenize, normalised.split(" ")))
        ids.append(
            np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), np.int32)
        )
        lengths.extend(map(len, tokens))
    return texts.to_list_array(np.concatenate(ids), texts.lengths_to_offsets(lengths))


def _make_fast_path_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    """Build an encoder that passes plain words and trailing punctuation directly to the model.

    Normalisation and pre-tokenisation take three times as long as the model. For these characters
    they reduce to a translation table, which is computed once. All other words fall back to the
    full tokenizer.
    """
    normalise = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    translation_table = {
        ord(char): "".join(piece for piece, _ in pre_tokenize(normalise(char)))
        for char in _LETTERS + _PUNCTUATION
    }
    run_cache = WordCache(
        partial(_encode_with_model, tokenizer, translation_table | {ord(" "): " "})
    )

    def encode(words: pa.Array) -> pa.ListArray:
        strings = words.view(pa.string())
        is_plain = pc.match_substring_regex(
            strings, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
        )
        plain_words = pc.ascii_lower(strings.filter(is_plain))
        needs_fallback = pc.invert(is_plain)
        data, offsets = texts.to_byte_buffer(plain_words)
        run_offsets = np.repeat(offsets, 2)[:-1]
        run_offsets[1::2] += pc.binary_length(
            pc.ascii_rtrim(plain_words, _PUNCTUATION)
        ).to_numpy()
        fast_result = run_cache.encode(
            texts.to_binary_array(data, run_offsets), np.arange(0, len(run_offsets), 2)
        )
        encoded = [
            texts.to_list_array(*fast_result),
            _encode_with_tokenizer(tokenizer, words.filter(needs_fallback)),
        ]
        return pa.concat_arrays(encoded).take(pc.rank(needs_fallback).to_numpy() - 1)

    return encode


def _build_word_cache(tokenizer: Tokenizer) -> WordCache | None:
    """Return a cache over the fastest per-word encoder that encodes the probe correctly, if any."""
    encoders = [partial(_encode_with_tokenizer, tokenizer)]
    added_token_chars = (
        set(token.content) for token in tokenizer.get_added_tokens_decoder().values()
    )
    has_plain_token = any(
        chars <= set(_LETTERS + _PUNCTUATION) for chars in added_token_chars
    )
    if not has_plain_token and None not in (
        tokenizer.normalizer,
        tokenizer.pre_tokenizer,
    ):
        encoders.insert(0, _make_fast_path_encoder(tokenizer))
    probe = pa.array([_PROBE_TEXT])
    expected_ids = _encode_with_tokenizer(tokenizer, probe).flatten()
    words = TokenizedTexts.of(probe).column()
    return next(
        (
            WordCache(encoder)
            for encoder in encoders
            if encoder(words).flatten() == expected_ids
        ),
        None,
    )


class TextEncoder:
    """A per-task tokenizer that caches token ids by word when doing so gives the same result."""

    def __init__(self, tokenizer_json: str):
        # Each task has one core, and every extra thread would keep its own heap and cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = _build_word_cache(self._tokenizer)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null texts yield no tokens."""
        if self._cache is None:
            encoded = _encode_with_tokenizer(self._tokenizer, column)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        words = TokenizedTexts.of(column)
        return self._cache.encode(words.column(), words.offsets)
