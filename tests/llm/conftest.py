import os

import pytest
import tiktoken

from citelake.llm.vocabulary import SPLIT_PATTERN, load_ranks
from citelake.operators import joins


@pytest.fixture(scope="session")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the vocabularies")
    return load_ranks()


@pytest.fixture(scope="session")
def tokenizer(ranks):
    return tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Disable broadcasting of materialized lookup tables and lower the hot-key threshold."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 5)
