"""Fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from tickframe.llm.queries import END_ID, tokenizer_path


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that encodes a text directly with the tokenizer and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
