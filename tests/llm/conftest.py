import os

import pytest
import tokenizers

from gateclock.llm import skew
from gateclock.llm.tokenizer import DEFAULT_FILE, load_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer():
    """Load the same vocabulary with Hugging Face `tokenizers`, the reference implementation ours must match."""
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )


@pytest.fixture(params=["broadcast", "salted"])
def each_lookup(request, monkeypatch):
    """Run a test with both join strategies: broadcast for small lookup tables and salted for large ones."""
    if request.param == "salted":
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", -1)


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and automatic broadcast joins, so that small inputs execute like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
