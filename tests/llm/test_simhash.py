import random

import numpy as np
import pytest
import xxhash

from isotherm.llm import reports
from isotherm.llm.hamming_balls import find_hamming_edges, spanning_forest
from isotherm.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.llm.support import (
    CLASHING_NAMES,
    documents,
    make_edge_case_rows,
    generate_random_text,
    read_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def reference_fingerprint(text: str | None) -> int:
    words = split_words(
        "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while pending_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in pending_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def reference_near_pairs(fingerprints: dict, radius: int) -> list[tuple]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and distance(fingerprints[a], fingerprints[b]) <= radius
    ]


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize(
    "radius, variants_per_range", [(0, 10**6), (3, 10**6), (4, 10**6), (4, 40_000)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, radius, variants_per_range
):
    rng = random.Random(radius)
    values = [0, -1, 2**63 - 1, 0x5555_0000_FFFF_1234]
    while len(values) < 300:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        values.append(((rng.choice(values) ^ flip_mask) + 2**63) % 2**64 - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    edges = collect_rows(
        find_hamming_edges(fingerprints_df.coalesce(2), radius, variants_per_range)
    )
    assert all(0 < distance(a, b) <= radius for a, b in edges)
    expected = reference_near_pairs({value: value for value in values}, radius)
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, expected)


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    cluster_df = spark.range(0, 512, 1, 2).selectExpr(
        "shiftleft(id, 50) AS fingerprint"
    )
    edges = collect_rows(find_hamming_edges(cluster_df, 4))
    # Each fingerprint has 255 neighbors but probes only 37 ranges, adding at most one edge per range.
    assert len(edges) < 37 * 512
    assert set(
        reference_connected_components([n << 50 for n in range(512)], edges).values()
    ) == {0}


def test_spanning_forest_preserves_connected_components():
    src, dst = np.random.default_rng(0).integers(200, size=(2, 180))
    edges = list(
        zip(
            *(endpoints.tolist() for endpoints in spanning_forest(src, dst, 200)),
            strict=True,
        )
    )
    components = reference_connected_components(
        range(200), list(zip(src.tolist(), dst.tolist(), strict=True))
    )
    assert reference_connected_components(range(200), edges) == components
    assert len(edges) == 200 - len(set(components.values()))


def test_fingerprints_match_reference_for_edge_case_and_short_texts(spark):
    rows = make_edge_case_rows() + [
        (0, text) for text in ["One", "a B\tc", "a b c d e", "É é", "a a a a a a b"]
    ]
    actual = collect_rows(documents(spark, rows).select("text", fingerprint()))
    assert [value % 2**64 for _, value in actual] == [
        reference_fingerprint(text) for text, _ in actual
    ]


def test_report_matches_brute_force(spark, data_root):
    corpus_dir = str(data_root / "sf0.01")
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in read_rows(corpus_dir)
    }
    components = reference_connected_components(
        fingerprints, reference_near_pairs(fingerprints, 4)
    )
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert len(set(components.values())) < len(set(fingerprints.values()))
    assert_same_rows(reports.simhash_groups(spark, corpus_dir), expected)


def test_keeps_one_row_per_duplicate_group_for_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        (9, generate_random_text(4, 250_000) + " and a new ending", "en"),
    ]
    expected = [
        (*row, *CLASHING_NAMES)
        for i, row in enumerate(rows)
        if i not in (1, 2, 3, 4, 6, 12)
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows, clashing=True)), expected
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(near_duplicate_groups(documents(spark, []))) == []
