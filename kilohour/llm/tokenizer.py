"""Fast encoding with a byte-level BPE tokenizer saved by the `tokenizers` library."""

from __future__ import annotations

import json
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from kilohour.llm.arrays import to_list_array, lengths_to_offsets
from kilohour.llm.chunks import SPLIT_PATTERN, encode_by_chunks

# Bytes that byte-level BPE maps to their own code points. The rest are mapped from U+0100 upwards.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# This string cannot occur within a chunk, because texts are split before the space it contains.
_SEPARATOR = "<|chunk end|>"
# `tiktoken` stores a backtracking entry per whitespace character before a lookahead and fails at a
# million entries. Matching in groups of 1,024 gives the same matches with 1,024x fewer entries.
_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)", r"(?:\s{1024})*\s{1,1024}(?!\S)")


class ByteTokenizer:
    """Produces the same ids as `tokenizers` without special tokens, at a tenth of the cost.

    Special token strings in the input are encoded as ordinary text. The file's merges must be
    sorted by token id so that `tiktoken` can apply them. Only the distinct words in each batch are
    passed to `tiktoken`.
    """

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_ranked_byte_bpe(config):
            raise ValueError(
                f"{path} is not a plain byte-level BPE with merges in id order."
            )
        non_printable = sorted(set(range(256)) - set(_PRINTABLE))
        unicode_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        special_ids = {token["id"] for token in config["added_tokens"]}
        self._ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if rank not in special_ids
        }
        self.largest_id = max(special_ids | set(self._ranks.values()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, using the smallest unsigned type that fits every id."""
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={_SEPARATOR: self.largest_id + 1},
        )
        return encode_by_chunks(texts, partial(self._encode_chunks, encoding))

    def _encode_chunks(
        self, encoding: tiktoken.Encoding, chunks: np.ndarray
    ) -> pa.ListArray:
        ids = encoding.encode_to_numpy(
            _SEPARATOR.join([*chunks, ""]), allowed_special="all"
        )
        separator_idx = np.flatnonzero(ids > self.largest_id)
        token_ids = np.delete(ids, separator_idx).astype(
            np.min_scalar_type(self.largest_id)
        )
        return to_list_array(
            token_ids, lengths_to_offsets(np.diff(separator_idx, prepend=-1) - 1)
        )


def _is_ranked_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or not all(token["special"] for token in config["added_tokens"])
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merge_ids == sorted(merge_ids)
