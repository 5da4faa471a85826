from __future__ import annotations

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer

from kilohour.llm.hilbert import hilbert_keys
from kilohour.llm.inputs import resolve_tokenizer_path
from kilohour.llm.jobs import PACKING_TOKENIZER, packing_layout
from kilohour.llm.tokenizer import ByteTokenizer
from tests.llm.test_bpe import EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def tokenizer():
    return ByteTokenizer(resolve_tokenizer_path(PACKING_TOKENIZER))


@pytest.fixture(scope="module")
def expected_ids():
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(PACKING_TOKENIZER))
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 1), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@settings(deadline=None, database=None, max_examples=20)
@given(texts=EDGE_CASE_TEXTS)
def test_token_ids_match_reference_tokenizer(tokenizer, expected_ids, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))


@pytest.mark.parametrize("blanks", [1023, 1024, 1025, 2048, 2049, 1_100_000])
def test_long_whitespace_runs_match_reference_tokenizer(
    tokenizer, expected_ids, blanks
):
    texts = ["one" + "\n" * blanks + "two", "\n" * blanks]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        ByteTokenizer(resolve_tokenizer_path("word_bpe_49k.json"))
