"""Fixtures that load the public tokenizer from the directory set in TOKENIZER_DIR."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from lotledger.llm.bpe import load_vocabulary
from lotledger.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="session")
def vocabulary(tokenizer_path):
    return load_vocabulary(tokenizer_path)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path):
    return Tokenizer.from_file(str(tokenizer_path))
