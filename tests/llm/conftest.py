import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from tallywright.llm.queries import TOKENIZER_FILE
from tallywright.llm.tokenizer import Tokenizer, load_tokenizer


@cache
def library_encoder(name: str) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes a whole text with the tokenizer's native library."""
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        sp_processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: sp_processor.encode(text or "")
    hf_tokenizer = tokenizers.Tokenizer.from_file(path)
    return cache(
        lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids
    )


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return load_tokenizer(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def encode() -> Callable[[str | None], list[int]]:
    return library_encoder(TOKENIZER_FILE)
