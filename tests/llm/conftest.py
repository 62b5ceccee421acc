"""Shared fixtures for the text operator tests."""

import pytest
from tokenizers import Tokenizer

from deedflow.llm.tokens import tokenizer_file


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that computes reference token IDs directly with the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
