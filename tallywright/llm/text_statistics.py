"""Language-agnostic text quality statistics based on character class distribution and repetition."""

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallywright.llm.blocks import (
    apply_blockwise,
    sizes_to_parent_indices,
    rolling_hashes,
    to_struct_array,
    sliding_windows,
)
from tallywright.llm.columns import text_or_empty
from tallywright.llm.segments import NON_WHITESPACE_PATTERN, Characters, Words

STATISTICS = (
    "n_words",
    "mean_word_length",
    "words_per_line",
    "letter_share",
    "capital_share",
    "digit_share",
    "stop_share",
    "exclamation_share",
    "symbol_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_phrase_share",
    "repeated_line_share",
)

_PHRASE_WORDS = 5
_CHAR_CLASSES = _SPACE, _SMALL, _CAPITAL, _DIGIT, _STOP, _EXCLAMATION, _SYMBOL = range(
    7
)


def text_statistics(text_col: str) -> Column:
    """Return a struct of ``STATISTICS`` per full text. Ratios with a zero denominator (e.g. null or empty text) are 0."""
    fields = ", ".join(f"{name} double" for name in STATISTICS)
    return apply_blockwise(
        _compute_statistics, text_or_empty(text_col), f"struct<{fields}>"
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    n_texts = len(texts)
    characters = Characters(texts)
    words = Words(texts, NON_WHITESPACE_PATTERN)
    bin_idx = sizes_to_parent_indices(np.diff(characters.offsets)) * len(
        _CHAR_CLASSES
    ) + characters.mapped(_classify_char, np.uint8)
    class_counts = (
        np.bincount(bin_idx, minlength=n_texts * len(_CHAR_CLASSES))
        .reshape(n_texts, -1)
        .T
    )
    n_non_space = class_counts.sum(axis=0) - class_counts[_SPACE]
    n_letters = class_counts[_SMALL] + class_counts[_CAPITAL]

    n_words = np.diff(words.offsets)
    hashes = words.word_hashes()
    n_distinct_words, top_word_count = _count_distinct_and_top(
        hashes, sizes_to_parent_indices(n_words), n_texts
    )
    bigram_text_idx, bigram_starts = sliding_windows(words.offsets, 2)
    n_doubled_words = np.bincount(
        bigram_text_idx[hashes[bigram_starts] == hashes[bigram_starts + 1]],
        minlength=n_texts,
    )
    phrase_text_idx, phrase_starts = sliding_windows(words.offsets, _PHRASE_WORDS)
    n_phrases = np.bincount(phrase_text_idx, minlength=n_texts)
    n_distinct_phrases, _ = _count_distinct_and_top(
        rolling_hashes(hashes, _PHRASE_WORDS)[phrase_starts], phrase_text_idx, n_texts
    )
    lines_per_text = [
        list(filter(bytes.strip, text.splitlines()))
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    n_lines, n_distinct_lines = np.array(
        [(len(lines), len(set(lines))) for lines in lines_per_text]
    ).T

    ratios = {
        "n_words": (n_words, 1),
        "mean_word_length": (n_non_space, n_words),
        "words_per_line": (n_words, n_lines),
        "letter_share": (n_letters, n_non_space),
        "capital_share": (class_counts[_CAPITAL], n_letters),
        "digit_share": (class_counts[_DIGIT], n_non_space),
        "stop_share": (class_counts[_STOP], n_non_space),
        "exclamation_share": (class_counts[_EXCLAMATION], n_non_space),
        "symbol_share": (class_counts[_SYMBOL], n_non_space),
        "distinct_word_share": (n_distinct_words, n_words),
        "top_word_share": (top_word_count, n_words),
        "doubled_word_share": (n_doubled_words, n_words),
        "repeated_phrase_share": (n_phrases - n_distinct_phrases, n_phrases),
        "repeated_line_share": (n_lines - n_distinct_lines, n_lines),
    }
    return to_struct_array(
        **{
            name: numerator / np.maximum(denominator, 1)
            for name, (numerator, denominator) in ratios.items()
        }
    )


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _SPACE
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _SMALL
    if category[0] == "N":
        return _DIGIT
    if character in "!?¡¿！？":
        return _EXCLAMATION
    return (
        _STOP
        if character in ".,;:'\"…。，、" or category in ("Pd", "Pi", "Pf")
        else _SYMBOL
    )


def _count_distinct_and_top(
    hashes: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct hashes and the count of the most frequent hash for each text."""
    # Pack the text index into the key's upper bits so that a single sort orders by text, then hash.
    shift = n_texts.bit_length()
    keys, counts = np.unique(
        (text_idx.astype(np.uint64) << (64 - shift)) | (hashes >> shift),
        return_counts=True,
    )
    key_text_idx = (keys >> (64 - shift)).astype(np.intp)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, key_text_idx, counts)
    return np.bincount(key_text_idx, minlength=n_texts), max_counts
