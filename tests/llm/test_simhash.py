from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from kilohour.llm.jobs import near_duplicate_report
from kilohour.llm.simhash import block_masks


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_clusters(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize("shared", range(1, 9))
def test_every_shared_byte_combination_covers_a_block_mask(shared):
    masks = block_masks(shared)
    for positions in combinations(range(8), shared):
        shared_bits = sum(0xFF << 8 * position for position in positions)
        assert any(mask % 2**64 & ~shared_bits == 0 for mask in masks)
