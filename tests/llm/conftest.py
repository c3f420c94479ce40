import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from closebell.llm.bpe import DEFAULT_TOKENIZER_FILE, WordBpeTokenizer


@pytest.fixture(scope="session")
def tokenizer() -> WordBpeTokenizer:
    return WordBpeTokenizer()


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
