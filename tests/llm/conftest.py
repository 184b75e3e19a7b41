import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])
