"""Fixtures that load the public tokenizer with this package and with the reference ``tokenizers`` library."""

import os
from pathlib import Path

import pytest
from hypothesis import settings
from tokenizers import Tokenizer

from walletlens.llm.vocabulary import DEFAULT_TOKENIZER, Vocabulary, load_vocabulary

# Disable Hypothesis deadlines: Arrow's lazy imports inflate the runtime of the first example.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    )
