from __future__ import annotations

import os

import pytest
import tokenizers

from lauter.llm.tokens import BYTE_BPE_FILE, vocabulary_path


@pytest.fixture(scope="session")
def tokenizer_path():
    return vocabulary_path(BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def encode(tokenizer_path):
    """Return a reference encoder that converts a full text to token ids using the tokenizers library."""
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def corpus(data_folder):
    return os.path.join(data_folder, "sf0.001")
