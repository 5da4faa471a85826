from __future__ import annotations

import pytest


@pytest.fixture(params=["small_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, synthetic edge-case and empty corpus directories."""
    return request.getfixturevalue(request.param)
