"""Fixtures for the tokenizer file and the reference tokenizer that the encoder must match."""

import os

import pytest
import tokenizers

from addrforge.llm.bpe import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@pytest.fixture(scope="session")
def library(tokenizer_file):
    return tokenizers.Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="session")
def library_ids(library):
    """Provide a function that returns the reference token IDs for a text, treating None as empty."""
    return lambda text: library.encode(text or "", add_special_tokens=False).ids
