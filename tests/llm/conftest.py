"""The middle-sized corpus, for models that need more labelled rows."""

from __future__ import annotations

import pytest

from tests.conftest import data_root


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_root()}/sf0.1"
