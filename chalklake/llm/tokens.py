"""Token ids for many texts at once, as done inside one task."""

import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from chalklake.llm.words import (
    lengths_to_offsets,
    chunk_ranges,
    utf8_to_texts,
    texts_to_utf8,
)

ID_TYPE = np.dtype("<u4")

# The cache of words stops growing at about this size. An entry costs this much beyond its word and ids.
_CACHE_BYTES = 80 << 20
_ENTRY_BYTES = 130

_WORDS_PER_CALL = 256


class Encoder:
    """Gives the ids of a `tokenizers` tokenizer, but encodes each distinct word once where that is sound.

    A byte-level tokenizer never joins a visible character with the white space after it, nor a letter
    with a full stop or comma. Its texts can be cut there into words, whose ids do not depend on their neighbours.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        splitter = tokenizer.pre_tokenizer
        added = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(splitter, ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and all(
                token.content.isascii() and not re.search(r"[\s.,]", token.content)
                for token in added
            )
            and not any(token.lstrip or token.rstrip for token in added)
        )
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._cache: dict[bytes, bytes] = {}
        self._cache_room = _CACHE_BYTES

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Each text's ids, as `ID_TYPE` numbers in a row. A null text has none."""
        for rows in chunk_ranges(texts):
            if self._by_word:
                yield from self._encode_by_word(texts[rows])
            else:
                yield from (
                    self._ids([text or ""]).tobytes()
                    for text in texts[rows].to_pylist()
                )

    def _encode_by_word(self, texts: pa.Array) -> Iterator[bytes]:
        data, text_bounds = texts_to_utf8(texts)
        cuts = _word_bounds(data, text_bounds)
        words = utf8_to_texts(data, cuts).cast(pa.large_binary()).dictionary_encode()
        first_words = np.searchsorted(cuts, text_bounds)

        at_edge = np.zeros(len(cuts), bool)
        at_edge[first_words] = at_edge[first_words - 1] = True
        inner = np.zeros(len(words.dictionary), bool)
        inner[
            words.indices.to_numpy()[~at_edge[:-1] & (data[cuts[:-1]] <= ord(" "))]
        ] = True

        distinct = self._look_up(words.dictionary.to_numpy(zero_copy_only=False), inner)
        ids, id_bounds = texts_to_utf8(distinct.take(words.indices))
        return (
            ids[start:end].tobytes()
            for start, end in pairwise(id_bounds[first_words].tolist())
        )

    def _look_up(self, words: np.ndarray, inner: np.ndarray) -> pa.Array:
        """The ids of each word. Inner words start with white space and end without, so they can be run together."""
        ids = np.fromiter(map(self._cache.get, words), object, len(words))
        new = np.equal(ids, None)
        for index in np.flatnonzero(new & ~inner):
            ids[index] = self._ids([words[index].decode()]).tobytes()

        run = words[new & inner].tolist()
        lines = [
            b"".join(run[at : at + _WORDS_PER_CALL]).decode()
            for at in range(0, len(run), _WORDS_PER_CALL)
        ]
        run_ids = self._ids(lines)
        word_bounds = lengths_to_offsets(np.fromiter(map(len, run), np.int64, len(run)))
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[run_ids]), word_bounds
        )
        found = (
            utf8_to_texts(run_ids, ends * ID_TYPE.itemsize)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        ids[new & inner] = found

        self._cache_room -= _ENTRY_BYTES * len(run) + word_bounds[-1] + run_ids.nbytes
        if self._cache_room > 0:
            self._cache.update(zip(run, found))
        return pa.array(ids, pa.large_binary())

    def _ids(self, texts: list[str]) -> np.ndarray:
        # One text to a call, since a longer batch would use threads beyond the task's one core.
        encoded = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )
        return np.fromiter(chain.from_iterable(encoded), ID_TYPE)


def _word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """The ends of the texts, each space or newline after a visible character, and each stop or comma after a to z."""
    gaps = 2 + np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n")))
    last, lead = data[gaps - 1], data[gaps - 2]
    visible_ascii = (last > 0x20) & (last < 0x7F)
    two_byte_letter = (lead > 0xC2) & (lead < 0xE0)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (
        ((data[1:] == ord(".")) | (data[1:] == ord(",")))
        & (data[:-1] >= ord("a"))
        & (data[:-1] <= ord("z"))
    )
    cut[gaps[visible_ascii | two_byte_letter]] = cut[text_bounds] = True
    return np.flatnonzero(cut)
