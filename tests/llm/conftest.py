import os

import pytest

from churnkit.llm.likelihood import VOCABULARY as PIECES
from churnkit.llm.token_automaton import VOCABULARY


@pytest.fixture(scope="session")
def vocabulary():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), VOCABULARY)
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no folder with the vocabulary file")
    return path


@pytest.fixture(scope="session")
def piece_vocabulary():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), PIECES)
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no folder with the vocabulary of pieces")
    return path
