from __future__ import annotations

import os

import pytest

from arearank.llm.bpe import VOCABULARY_FILE


@pytest.fixture(scope="session")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
