import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import frame, values
from tests.llm.corpora import (
    create_documents_df,
    get_min_id,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    load_sample_rows,
)
from waitlake.llm.golay import compute_fuzzy_keys, find_nearby_indices
from waitlake.llm.queries import simhash_components
from waitlake.llm.simhash import (
    find_similarity_edges,
    drop_near_duplicates,
    find_near_duplicates,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    return components


def group_by_hamming_distance(fingerprints, distance: int = 2) -> dict:
    edges = (
        pair
        for pair in combinations(set(fingerprints), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    )
    return reference_connected_components(fingerprints, edges)


def brute_force_near_dedup(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    components = group_by_hamming_distance([fp for _, fp in fingerprints])
    return [
        (
            doc_id,
            fp,
            get_min_id(i for i, other_fp in fingerprints if other_fp in components[fp]),
        )
        for doc_id, fp in fingerprints
    ]


@pytest.fixture(scope="module")
def rows():
    words = generate_text(1, 3000).split()
    near_duplicates = [
        (i, " ".join(words[: 100 * i] + words[100 * i + 1 :])) for i in range(12)
    ]
    return [
        *make_edge_case_rows(),
        *near_duplicates,
        (20, "Two Words"),
        (21, "two\nWORDS"),
        (22, "É"),
        (23, "é"),
    ]


def test_golay_code_corrects_three_errors_and_returns_six_indices_at_distance_three():
    for weight, n_indices in [(1, 1), (2, 1), (3, 6)]:
        indices = find_nearby_indices(
            np.array(
                [
                    sum(1 << bit for bit in bits)
                    for bits in combinations(range(23), weight)
                ]
            )
        )
        assert not indices[:, 0].any()
        assert {len(set(row)) for row in indices} == {n_indices}


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 2**64 - 1))
def test_fingerprints_within_two_bits_share_a_key(fingerprint):
    neighbors = [
        fingerprint ^ (1 << i | 1 << j) for i in range(64) for j in range(i + 1)
    ]
    row_indices, keys = compute_fuzzy_keys(
        np.array([fingerprint, *neighbors], np.uint64).view(np.int64)
    )
    assert set(row_indices[np.isin(keys, keys[row_indices == 0])]) == set(
        range(len(neighbors) + 1)
    )


def test_unrelated_fingerprints_have_no_key_collisions():
    _, keys = compute_fuzzy_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    )
    assert len(np.unique(keys)) == len(keys) <= 33 * 20_000


@pytest.mark.parametrize(("distance", "max_bucket"), [(2, 1000), (2, 3), (1, 3)])
def test_similarity_edges_yield_same_components_as_all_pairs(
    spark, distance, max_bucket
):
    rng = random.Random(0)
    centers = [rng.getrandbits(64) for _ in range(20)] + [0] * 40
    bit_flips = (
        [rng.randrange(0, 64, 3) for _ in range(rng.randint(0, 4))] for _ in range(600)
    )
    fingerprints = [
        to_signed_int64(rng.choice(centers) ^ sum(1 << bit for bit in set(bits)))
        for bits in bit_flips
    ]
    edges_df = find_similarity_edges(
        frame(spark, "fingerprint long", [(fp,) for fp in fingerprints]),
        distance,
        max_bucket,
    )
    assert reference_connected_components(
        fingerprints, edges_df.distinct().collect()
    ) == group_by_hamming_distance(fingerprints, distance)


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="within 2 bits"):
        find_similarity_edges(frame(spark, "fingerprint long", []), 3)


def test_near_duplicates_and_edge_cases_match_brute_force(spark, rows):
    expected = brute_force_near_dedup(rows)
    assert len({fp for _, fp, component in expected if component == 0}) > 1
    assert values(find_near_duplicates(create_documents_df(spark, rows))) == sort_rows(
        (i, to_signed_int64(fp), c) for i, fp, c in expected
    )


def test_drop_near_duplicates_keeps_one_row_per_component_and_all_columns(spark):
    docs = create_documents_df(
        spark, [*make_edge_case_rows(), (20, "Two Words"), (21, "two\nWORDS")]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id") == [
        (None,),
        (20,),
        (1000,),
        (1003,),
        (1005,),
        (1005,),
        (1007,),
        (1008,),
    ]


def test_empty_table_returns_no_components(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_sample_components_match_brute_force(spark, data_root):
    expected = [
        (doc_id, f"{fp:016x}", component)
        for doc_id, fp, component in brute_force_near_dedup(load_sample_rows(data_root))
    ]
    assert values(simhash_components(spark, f"{data_root}/sf0.001")) == sort_rows(
        expected
    )
