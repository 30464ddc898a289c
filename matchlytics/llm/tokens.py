"""Tokenization from a ``tokenizers`` file, with a cache to avoid re-encoding repeated words."""

import re
from collections.abc import Callable, Iterable
from functools import cached_property, lru_cache
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from matchlytics.llm.arrays import to_binary_array, to_byte_buffer

# Per-task size limit for cached words and their ids. The first words seen tend to be the most
# frequent, so they stay cached until enough misses suggest that the vocabulary has shifted.
_MAX_CACHE_BYTES = 24 * 2**20
_MISSES_BEFORE_CACHE_RESET = 20_000_000
_LATIN_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]


class Encoder:
    """A tokenizer that can be broadcast, so only the submitting machine needs its file."""

    def __init__(self, tokenizer_path: str) -> None:
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        max_id = max(Tokenizer.from_str(self._definition).get_vocab().values())
        self.id_type = np.dtype(np.uint16 if max_id < 2**16 else np.uint32)

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``eos_id`` after each text, and the text offsets."""
        buffer, offsets = to_byte_buffer(self._encode_texts(texts.cast(pa.string())))
        offsets = offsets // self.id_type.itemsize
        ids = np.insert(buffer.view(self.id_type), offsets[1:], eos_id)
        return ids, offsets + np.arange(len(offsets))

    @cached_property
    def _encode_texts(self) -> Callable[[pa.Array], pa.Array]:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encoder = _WordEncoder(tokenizer, self.id_type)
        return encoder.by_word if encoder.suits_tokenizer() else encoder.whole


class _WordEncoder:
    """Caching word-level encoder for tokenizers that mark word ends and discard whitespace."""

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._id_type = id_type
        self._words, self._ids, self._misses = (
            pa.array([], pa.string()),
            self._packed([]),
            0,
        )
        letter_pieces = {letter: self._pieces(letter) for letter in _LATIN_LETTERS}
        char_map = {
            letter: pieces[0]
            for letter, pieces in letter_pieces.items()
            if len(pieces) == 1
        }
        self._spelling = str.maketrans(char_map)
        self._plain_word = re.compile(
            f"([a-z{''.join(char_map)}]+)([{re.escape(punctuation)}]*)"
        )
        self._punctuation_ids = lru_cache(1024)(self._text_ids)

    def whole(self, texts: pa.Array) -> pa.Array:
        """Encode each text directly with the tokenizer, packing its ids into a binary value."""
        return self._packed(map(self._text_ids, texts.to_pylist()))

    def by_word(self, texts: pa.Array) -> pa.Array:
        """Encode texts using cached per-word ids; matches ``whole`` for compatible tokenizers."""
        words = pc.ascii_split_whitespace(texts)
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, words.flatten()]
        ).dictionary_encode()
        new_words = dict_encoded.dictionary[num_cached:].to_numpy(zero_copy_only=False)
        ids = pa.concat_arrays(
            [self._ids, self._packed(map(self._word_ids, new_words))]
        )

        self._misses += len(new_words)
        if self._misses > _MISSES_BEFORE_CACHE_RESET:
            self._words, self._ids, self._misses = self._words[:0], self._ids[:0], 0
        elif self._words.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES:
            self._words, self._ids = dict_encoded.dictionary, ids

        buffer, word_offsets = to_byte_buffer(
            ids.take(dict_encoded.indices[num_cached:])
        )
        return to_binary_array(buffer, word_offsets[words.offsets.to_numpy()])

    def suits_tokenizer(self) -> bool:
        """Check whether the tokenizer encodes words and trailing punctuation independently."""
        words = [f"a{letter}{letter}" for letter in _LATIN_LETTERS]
        words += [f"The{mark}" for mark in punctuation]
        probes = pa.array(
            [separator.join(["", *words, "", ""]) for separator in " \t\n\r\f\v"]
        )
        word_suffix = getattr(self._model, "end_of_word_suffix", None)
        return bool(word_suffix) and self.by_word(probes) == self.whole(probes)

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, word: str) -> list[int]:
        """Encode a word; plain words skip the costly normalization and pre-tokenization steps."""
        match = self._plain_word.fullmatch(word)
        if not match:
            return self._text_ids(word)
        tokens = self._model.tokenize(match[1].translate(self._spelling))
        return [token.id for token in tokens] + self._punctuation_ids(match[2])

    def _packed(self, id_lists: Iterable[list[int]]) -> pa.Array:
        ids, offsets = [], [0]
        for id_list in id_lists:
            ids += id_list
            offsets.append(len(ids))
        return to_binary_array(np.array(ids, self._id_type), np.array(offsets))

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )
