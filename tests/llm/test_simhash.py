"""Tests for SimHash near-duplicate detection against reference fingerprints computed per bit and compared pairwise."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash

from skytill.llm.golay import codeword_index, fuzzy_keys
from skytill.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    ascii_lower,
    random_text,
    with_edge_case_ids,
    words_of,
)


def fingerprint(text: str | None) -> int:
    words = words_of(ascii_lower(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        queue = [root] if components.setdefault(root, root) == root else []
        for current in queue:
            for candidate in fingerprints.keys() - components.keys():
                if (
                    (fingerprints[current] ^ fingerprints[candidate]) % 2**64
                ).bit_count() <= max_distance:
                    components[candidate] = root
                    queue.append(candidate)
    return components


def test_golay_code_corrects_three_bit_errors():
    errors = np.array(
        [sum(1 << bit for bit in bits) for bits in itertools.combinations(range(23), 3)]
    )
    codeword = 0xC75 << 7 ^ 0xC75
    assert set(codeword_index(errors ^ codeword)) == {codeword >> 11}


@pytest.mark.parametrize("seed", range(6))
def test_fingerprints_within_hamming_distance_three_share_a_key(seed):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in (1, 2, 3)
        for bits in itertools.combinations(range(64), n)
    ]
    centre = np.random.default_rng(seed).integers(-(2**63), 2**63, 1)
    neighbours = np.array(flip_masks, np.uint64).view(np.int64) ^ centre
    keys, fingerprints = fuzzy_keys(neighbours)
    assert set(fingerprints[np.isin(keys, fuzzy_keys(centre)[0])]) == set(neighbours)


def test_unrelated_fingerprints_rarely_share_a_key():
    keys = np.sort(
        fuzzy_keys(np.random.default_rng(0).integers(-(2**63), 2**63, 20_000))[0]
    )
    assert len(keys) < 60 * 20_000 and np.count_nonzero(np.diff(keys) == 0) < 100


def test_matches_reference_on_duplicates_near_duplicates_and_edge_case_rows(spark):
    rng = random.Random(0)
    originals = [random_text(rng, 300) for _ in range(10)]
    near_duplicates = [
        f"{text} {random_text(rng, extra_words)}"
        for text in originals
        for extra_words in (1, 3, 9)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *near_duplicates,
                *originals,
                originals[0].upper(),
                "a b " * 300_000,
                "a b " * 50,
            ]
        )
    )
    fingerprints = {
        doc_id: fingerprint(text if len(text or "") < 10**6 else "a b " * 50)
        for doc_id, text in texts.items()
    }
    components = connected_components(fingerprints)
    assert 10 < len(set(components.values())) < len(set(fingerprints.values()))

    docs = documents(spark, with_edge_case_ids(texts))
    actual = by_id(near_duplicate_groups(docs), "fingerprint", "component_id")
    assert {
        doc_id: (value % 2**64, component_id)
        for doc_id, (value, component_id) in actual.items()
    } == {doc_id: (fingerprints[doc_id], components[doc_id]) for doc_id in texts}
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and by_id(deduped_df, "text") == {
        doc_id: texts[doc_id] for doc_id in components.values()
    }


@pytest.mark.parametrize("max_distance", [1, 3])
def test_components_match_reference_with_long_chains_and_hot_keys(spark, max_distance):
    rng = random.Random(1)

    def flip_bits(value: int, num_flips: int, bit_width: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_flips))

    chain = itertools.accumulate(
        range(60),
        lambda value, step: flip_bits(value, 3 + (step == 30), 63),
        initial=2**62,
    )
    fingerprints = dict(
        enumerate(
            [
                *chain,
                *(flip_bits(-1, 4, 18) for _ in range(80)),
                *(flip_bits(-1, 2, 6) for _ in range(40)),
            ]
        )
    )
    df = spark.createDataFrame(list(fingerprints.items()), "id long, fingerprint long")
    assert by_id(
        group_fingerprints(df, max_distance, 8), "component_id"
    ) == connected_components(fingerprints, max_distance)


def test_empty_input_returns_no_groups_and_unsupported_max_distance_raises(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_distance"):
        near_duplicate_groups(documents(spark, []), max_distance=4)
