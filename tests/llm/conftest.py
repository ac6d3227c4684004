"""Vocabulary files for the tests, from the folder that TOKENIZER_DIR names."""

import os

import pytest


@pytest.fixture(scope="session")
def word_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
