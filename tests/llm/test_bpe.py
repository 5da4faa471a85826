from __future__ import annotations

import base64
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kilohour.llm import bpe
from kilohour.llm.chunks import SPLIT_PATTERN, encode_by_chunks
from kilohour.llm.inputs import resolve_tokenizer_path
from kilohour.llm.jobs import MULTILINGUAL_RANKS, token_round_trip

EDGE_CASE_CHARACTERS = "aelst'1.é語😀 \n\t\x1c\x85\xa0\u2028\u3000\u088f\U000105c0"
EDGE_CASE_TEXTS = st.lists(st.text(EDGE_CASE_CHARACTERS, max_size=40), max_size=5)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(resolve_tokenizer_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split,
        resolve_tokenizer_path(MULTILINGUAL_RANKS).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None, database=None, max_examples=200)
@given(texts=EDGE_CASE_TEXTS)
def test_chunked_encoding_matches_tiktoken(vocabulary, expected_ids, texts):
    ids = encode_by_chunks(
        pa.array(texts, pa.string()),
        lambda chunks: bpe.encode_strings(chunks, vocabulary),
    )
    assert ids.to_pylist() == list(map(expected_ids, texts))


def test_merges_leftmost_lowest_rank_pair_first():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"aa": 257,
        b"ab": 258,
    }
    ids = bpe.encode_strings(
        np.array(["aaa", "abc", "aaaaab", "bcb"]), bpe.Vocabulary(ranks)
    )
    assert ids.to_pylist() == [[257, 97], [97, 256], [257, 257, 258], [256, 98]]


@pytest.mark.parametrize(
    ("pieces", "longest"), [(1, 200_000), (8, 500), (9, 500), (300, 500)]
)
def test_long_pieces_match_tiktoken_across_batch_sizes(
    vocabulary, expected_ids, pieces, longest
):
    rng = random.Random(pieces)
    texts = [
        "".join(
            rng.choices(("acgt", "a", "étes")[n % 3], k=longest - rng.randrange(200))
        )
        for n in range(pieces)
    ]
    ids = bpe.encode_strings(np.array(texts, object), vocabulary)
    assert ids.to_pylist() == list(map(expected_ids, texts))
