"""Wrappers for public tokenizers that expose pre-tokenization and encoding as separate steps.

No token spans two pre-tokens, and pre-tokens repeat heavily within a corpus, so the expensive encoding step only has
to run once per distinct pre-token. Token ids match the tokenizer's own library, with no special tokens added.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tallywright.llm.blocks import EncodedLists, dictionary_encode_lists, expand_codes

# Config of word-level BPE tokenizers that lowercase the text and discard whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin, Greek, Cyrillic, punctuation and Han characters that neither compose under NFC nor expand when lowercased.
SIMPLE_CHARACTERS = "!-~¡-įı-ɏΑ-ΡΣ-ώЀ-џ‐-‧一-龥"


class Tokenizer(ABC):
    """Base class for tokenizers with ids from 0 to ``size - 1``. Larger blocks benefit more from word deduplication."""

    size: int

    def pre_tokens(self, texts: pa.Array) -> EncodedLists:
        """Return the dictionary-encoded pre-tokens of each text in a block."""
        return dictionary_encode_lists(self._cut_each(texts))

    def encode(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        return pa.array(
            map(self._ids, pre_tokens.to_pylist()),
            pa.list_(pa.uint32()),
            size=len(pre_tokens),
        )

    def ids(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of a block, with ``end_id`` after each text, and the offsets of the texts."""
        pre_tokens = self.pre_tokens(texts)
        ids = expand_codes(pre_tokens.codes, self.encode(pre_tokens.values))
        offsets = ids.offsets.to_numpy().astype(np.int64)
        return np.insert(
            ids.values.to_numpy(), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _cut_each(self, texts: pa.Array) -> pa.ListArray:
        decoded = (
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array([self._cut(text) for text in decoded], pa.list_(pa.string()))

    @abstractmethod
    def _cut(self, text: str) -> list[str]:
        """Split a single text into pre-tokens."""

    @abstractmethod
    def _ids(self, pre_token: str) -> list[int]:
        """Encode a single pre-token as token ids."""


def load_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Load a ``tokenizers`` file (.json) or a SentencePiece model (.model). Executors do not need the file.

    ``name`` is a path or a file name in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
    if path.suffix == ".model":
        return _SentencePieceTokenizer(path.read_bytes())
    if path.suffix != ".json":
        raise ValueError(f"{path} is neither a .json nor a .model file.")
    config = json.loads(path.read_text(encoding="utf-8"))
    steps = (config["normalizer"] or {}).get("normalizers"), (
        config["pre_tokenizer"] or {}
    ).get("pretokenizers")
    return (
        _WordTokenizer(config)
        if steps == (_WORD_NORMALIZERS, _WORD_PRE_TOKENIZERS)
        else _JsonTokenizer(config)
    )


class _JsonTokenizer(Tokenizer):
    """Generic wrapper for a ``tokenizers`` file. As in that library, added tokens match anywhere in the text."""

    def __init__(self, config: dict):
        added_tokens = config["added_tokens"]
        if any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(
                "Added tokens that depend on their surroundings or on normalisation are not supported."
            )
        backend = tokenizers.Tokenizer.from_str(json.dumps(config))
        self.size = backend.get_vocab_size()
        self._normalizer = backend.normalizer
        self._pre_tokenizer = backend.pre_tokenizer
        self._model = backend.model
        self._added_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def _cut(self, text: str) -> list[str]:
        pre_tokens = []
        for part in filter(None, self._added.split(text)):
            if part in self._added_ids:
                pre_tokens.append(part)
                continue
            part = (
                self._normalizer.normalize_str(part)
                if self._normalizer is not None
                else part
            )
            splits = (
                self._pre_tokenizer.pre_tokenize_str(part)
                if self._pre_tokenizer is not None
                else [(part, None)]
            )
            pre_tokens += [pre_token for pre_token, _ in splits]
        return pre_tokens

    def _ids(self, pre_token: str) -> list[int]:
        if pre_token in self._added_ids:
            return [self._added_ids[pre_token]]
        return [token.id for token in self._model.tokenize(pre_token)]


class _WordTokenizer(_JsonTokenizer):
    """A tokenizer that discards whitespace, so each distinct word only has to be pre-tokenized once.

    Words made of ``SIMPLE_CHARACTERS`` take a vectorized Arrow path. The rest fall back to the ``tokenizers`` library.
    """

    def __init__(self, config: dict):
        super().__init__(config | {"pre_tokenizer": _WORD_PRE_TOKENIZERS[0]})
        # Byte-level vocabularies map unprintable bytes to code points starting at 256.
        unprintable = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        self._spelling = {byte: 256 + n for n, byte in enumerate(unprintable)}

    def pre_tokens(self, texts: pa.Array) -> EncodedLists:
        words = dictionary_encode_lists(
            pc.ascii_split_whitespace(texts.cast(pa.string()))
        )
        is_simple = pc.match_substring_regex(words.values, f"^[{SIMPLE_CHARACTERS}]+$")
        for added_token in self._added_ids:
            is_simple = pc.and_not(
                is_simple, pc.match_substring(words.values, added_token)
            )
        delimited = pc.replace_substring_regex(
            pc.utf8_lower(words.values.filter(is_simple)), _WORD_PATTERN, r"\0 "
        )
        simple_splits = pc.ascii_split_whitespace(pc.ascii_rtrim_whitespace(delimited))
        fallback_splits = self._cut_each(words.values.filter(pc.invert(is_simple)))
        splits = dictionary_encode_lists(
            pa.concat_arrays([simple_splits, fallback_splits])
        )
        inverse_order = np.argsort(
            np.argsort(~is_simple.to_numpy(zero_copy_only=False), kind="stable"),
            kind="stable",
        )
        return EncodedLists(
            expand_codes(words.codes, splits.codes.take(inverse_order)), splits.values
        )

    def _ids(self, pre_token: str) -> list[int]:
        if (
            not (pre_token.isascii() and pre_token.isprintable())
            and pre_token not in self._added_ids
        ):
            pre_token = pre_token.encode().decode("latin-1").translate(self._spelling)
        return super()._ids(pre_token)


class _SentencePieceTokenizer(Tokenizer):
    """Wrapper for a SentencePiece model with the usual settings: a dummy prefix space and no cross-word pieces."""

    def __init__(self, model_proto: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self.size = self._library.vocab_size()
        if self._ids("of the") != self._ids("of") + self._ids("the"):
            raise ValueError(
                "This SentencePiece model does not encode words one by one."
            )

    def _cut(self, text: str) -> list[str]:
        return re.split(r"(?<=[^\s▁]) (?=\S)", text)

    def _ids(self, pre_token: str) -> list[int]:
        return self._library.encode(pre_token)
