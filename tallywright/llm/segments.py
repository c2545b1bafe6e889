"""Word and character tokenization of a block of texts into flat arrays."""

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from tallywright.llm.blocks import sizes_to_offsets

# Token patterns: anything delimited by ASCII whitespace, and runs of a-z, digits and non-ASCII characters.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Matches the seed of Spark's xxhash64, so a phrase has the same hash in Python and in SQL.
HASH_SEED = 42

_SPACE = ord(" ")


class Words:
    """Word tokens of ASCII-lowercased texts. ``pattern`` is a character class that may only exclude ASCII."""

    def __init__(self, texts: pa.Array, pattern: str):
        word_regex = re.compile(pattern.encode())
        translation_table = bytes(
            byte if word_regex.match(bytes([byte])) else _SPACE
            for byte in bytes(range(256)).lower()
        )
        encoded = texts.cast(pa.large_binary()).to_pylist()
        normalized = np.frombuffer(
            b" ".join([*encoded, b""]).translate(translation_table), np.uint8
        )
        is_word_byte = normalized != _SPACE
        is_word_end = np.roll(is_word_byte, 1) & ~is_word_byte
        joined = normalized[is_word_byte | is_word_end]

        self.offsets = np.searchsorted(
            np.flatnonzero(is_word_end),
            sizes_to_offsets([len(text) + 1 for text in encoded]),
        )
        self._starts = np.append(0, np.flatnonzero(joined == _SPACE) + 1)
        self._joined = joined.tobytes()

    def __len__(self) -> int:
        return len(self._starts) - 1

    def each(self) -> pa.Array:
        """Return all words as a flat string array."""
        offsets = self._starts - np.arange(len(self._starts))
        data = self._joined.replace(b" ", b"")
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, (offsets, data))]
        )
        return words.cast(pa.binary()).view(pa.string())

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the space-joined phrase for each word range ``[start, stop)``."""
        phrases = [
            self._joined[start:end] for start, end in self._bounds(starts, stops)
        ]
        return pa.array(phrases, pa.binary()).view(pa.string())

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the XXH64 hash of the phrase for each word range ``[start, stop)``."""
        joined = self._joined
        hash_fn = xxh64_intdigest
        seed = HASH_SEED
        return np.array(
            [
                hash_fn(joined[start:end], seed)
                for start, end in self._bounds(starts, stops)
            ],
            np.uint64,
        )

    def word_hashes(self) -> np.ndarray:
        """Return the XXH64 hash of each word."""
        return self.hashes(np.arange(len(self)), np.arange(len(self)) + 1)

    def _bounds(self, starts: np.ndarray, stops: np.ndarray) -> zip:
        return zip(
            memoryview(self._starts[starts]), memoryview(self._starts[stops] - 1)
        )


class Characters:
    """Code points of texts, each text padded with a space on both sides. Invalid UTF-8 decodes to U+FFFD."""

    def __init__(self, texts: pa.Array):
        padded = [
            f" {text.decode(errors='replace')} "
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        self.offsets = sizes_to_offsets([len(text) for text in padded])
        self._points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        self._present = np.flatnonzero(np.bincount(self._points))

    def mapped(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``func`` over all characters, calling it only once per distinct character."""
        lookup_table = np.zeros(self._present[-1] + 1, dtype)
        lookup_table[self._present] = [
            func(chr(code_point)) for code_point in self._present
        ]
        return lookup_table[self._points]
