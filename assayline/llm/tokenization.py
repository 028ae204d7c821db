"""Executor-side encoding of text columns into token ids."""

from array import array
from collections.abc import Iterable
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from assayline.llm.arrays import lengths_to_offsets
from assayline.llm.texts import Texts, split_words

_CASE_PRESERVING_SPLIT_TABLE = bytes(
    32 if bytes([byte]).isspace() else byte for byte in range(256)
)

# Lowercase Latin-1 letters, which are unchanged by Unicode normalization, and trailing punctuation.
_LETTERS = ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PUNCTUATION = '.,;:!?)"#$%&*'
_MIXED_CASE_LETTERS = _LETTERS + _LETTERS[:-1].upper()

_PROBE_TEXT = (
    f"  Two  words,\tit's\r\n1 2\x0b3\x0c. é ́a {_MIXED_CASE_LETTERS}{_PUNCTUATION} "
    + " ".join(letter + mark for letter in "aÉ" for mark in _PUNCTUATION)
)


class Encoder:
    """Wrapper around a ``tokenizers`` tokenizer with special tokens, padding and truncation off.

    Some tokenizers lowercase their input and split on whitespace and punctuation. If a probe text
    confirms this, each distinct word is encoded once, and up to ``cache_size`` words are cached
    across calls. Alphabetic words are then passed directly to the tokenizer's model, since
    normalization and pre-tokenization would only remap their characters. This produces the same
    ids in a fraction of the time.
    """

    def __init__(self, tokenizer_json: str, cache_size: int = 500_000) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._cached_words = cache_size
        self._words = pa.array([], pa.string())
        self._word_ids = _to_large_list_array([])
        pre_tokenizer = self._tokenizer.pre_tokenizer
        probe = pa.array([_PROBE_TEXT])
        self._spelling = {
            ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in _LETTERS
            if pre_tokenizer
        }
        self._by_word = self._encode_by_word(probe).equals(self._encode_whole(probe))

    def encode(self, texts: Texts) -> pa.LargeListArray:
        """Return the token ids of each text, or an empty list for a null."""
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: Texts) -> pa.LargeListArray:
        raw = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        decoded = (text.decode(errors="replace") for text in raw)
        encode = self._tokenizer.encode
        return _to_large_list_array(
            encode(text, add_special_tokens=False).ids for text in decoded
        )

    def _encode_by_word(self, texts: Texts) -> pa.LargeListArray:
        words = split_words(texts, _CASE_PRESERVING_SPLIT_TABLE)
        word_indices, vocabulary = words.numbered()
        parts = pa.concat_arrays(
            _split_trailing_punctuation(vocabulary.view(pa.string()))
        ).dictionary_encode()
        interleaved_indices = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        part_tokens = self._look_up(parts.dictionary).take(interleaved_indices)
        vocabulary_tokens = pa.LargeListArray.from_arrays(
            part_tokens.offsets[::2], part_tokens.values
        )
        word_tokens = vocabulary_tokens.take(word_indices)
        offsets = word_tokens.offsets.take(lengths_to_offsets(words.counts))
        return pa.LargeListArray.from_arrays(offsets, word_tokens.values)

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of distinct words, encoding only the cache misses."""
        cache_indices = np.full(len(words) + 1, -1)
        hit_positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices[hit_positions] = np.arange(len(hit_positions))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        is_alpha = np.asarray(
            pc.match_substring_regex(words.take(misses), f"^[{_LETTERS}]+$")
        )
        alpha = misses[is_alpha]
        non_alpha = misses[~is_alpha]
        cache_indices[np.append(alpha, non_alpha)] = len(self._words) + np.arange(
            len(misses)
        )
        alpha = words.take(alpha)
        non_alpha = words.take(non_alpha)

        tokenize = self._tokenizer.model.tokenize
        pre_tokenized = " ".join(np.asarray(alpha)).translate(self._spelling).split()
        alpha_ids = _to_large_list_array(
            [token.id for token in tokenize(word)] for word in pre_tokenized
        )
        word_ids = pa.concat_arrays(
            [self._word_ids, alpha_ids, self._encode_whole(non_alpha)]
        )
        self._words = pa.concat_arrays([self._words, alpha, non_alpha])[
            : self._cached_words
        ]
        self._word_ids = word_ids[: self._cached_words]
        return word_ids.take(cache_indices[:-1])


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split alphabetic words into their lowercased letters and their trailing punctuation."""
    stripped = pc.ascii_rtrim(words, _PUNCTUATION)
    is_alpha = pc.match_substring_regex(stripped, f"^[{_MIXED_CASE_LETTERS}]+$")
    alpha_words = pc.if_else(is_alpha, words, "")
    lowercased = pc.utf8_lower(pc.if_else(is_alpha, stripped, ""))
    return [
        pc.if_else(is_alpha, lowercased, words),
        pc.utf8_ltrim(alpha_words, _MIXED_CASE_LETTERS),
    ]


def _to_large_list_array(id_lists: Iterable[list[int]]) -> pa.LargeListArray:
    values, offsets = array("I"), array("q", [0])
    for ids in id_lists:
        values.fromlist(ids)
        offsets.append(len(values))
    return pa.LargeListArray.from_arrays(np.array(offsets), np.array(values, np.uint32))
