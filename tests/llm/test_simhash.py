"""Tests for SimHash near-duplicate detection against a brute-force all-pairs comparison."""

import re
from collections import Counter
from itertools import count
from random import Random

import numpy as np
import pytest
import xxhash

from rooftree.llm import vantage
from rooftree.llm.components import connected_components
from rooftree.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.tables import create_df


def reference_simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = np.array(
        [
            xxhash.xxh64(b" ".join(words[n : n + 3]), seed=42).intdigest()
            for n in shingle_starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_component_roots(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_components(points: np.ndarray, max_distance: int) -> dict:
    bits = points.view(np.uint64)
    neighbours = (
        points[np.bitwise_count(bits ^ query) <= max_distance].tolist()
        for query in bits
    )
    return find_component_roots(
        points.tolist(),
        (
            (src, dst)
            for src, targets in zip(points.tolist(), neighbours)
            for dst in targets
        ),
    )


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = brute_force_components(np.array(fingerprints, np.uint64), 3)
    min_id_by_root = {}
    for doc_id, fingerprint in sorted(
        (doc_id, fingerprint)
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
        if doc_id is not None
    ):
        min_id_by_root.setdefault(roots[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_id_by_root.get(roots[fingerprint]))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def generate_test_fingerprints() -> np.ndarray:
    rng, points = Random(1), []
    for _ in range(900):
        points.append(rng.getrandbits(64))
        for _ in range(rng.randint(0, 8)):
            points.append(
                points[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            )
    shared_prefix = [rng.getrandbits(32) for _ in range(600)]
    dense_cluster = [
        points[0] ^ (rng.getrandbits(64) & 0x1111111111111111) for _ in range(600)
    ]
    return np.unique(np.array(points + shared_prefix + dense_cluster, np.uint64)).view(
        np.int64
    )


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_overlapping_shards_preserve_connected_components(spark, max_distance):
    points = generate_test_fingerprints()
    fingerprints_df = create_df(
        spark, [(point,) for point in points.tolist()], "fingerprint long"
    )
    edges = vantage.find_hamming_edges(fingerprints_df, max_distance).collect()
    assert find_component_roots(points.tolist(), edges) == brute_force_components(
        points, max_distance
    )
    shard_sizes = Counter(
        row[:2]
        for row in vantage.assign_shards(fingerprints_df, max_distance).collect()
    )
    assert max(shard_sizes.values()) < len(points) / 3


def test_triangle_inequality_prunes_most_comparisons():
    points = np.random.default_rng(1).integers(2**64, size=50_000, dtype=np.uint64)
    leaves = vantage.route_to_leaves(
        vantage.build_tree(points, 0, 3, vantage.LEAF_POINTS, count()), points
    )
    assert sum(len(leaf) ** 2 for _, leaf in leaves) < len(points) ** 2 / 50


def test_connected_components_of_chains_stars_and_cycles(spark):
    chain = Random(2).sample(range(-50, 50), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (700, 701),
        (701, 702),
        (702, 700),
    ]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    components_df = connected_components(create_df(spark, edges * 2, "a long, b long"))
    assert_rows_equal(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_groups_and_drops_near_duplicates_with_edge_case_rows(spark, with_settings):
    words = [f"w{index}" for index in range(1500)]
    edited_rows = [
        (100 + n, " ".join([*words[: 50 * n], "EDIT", *words[50 * n :]]))
        for n in range(12)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *edited_rows,
        *((200 + n, "Two  WORDS" if n % 2 else "two\nwords") for n in range(30)),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    expected = brute_force_groups(rows)
    assert_rows_equal(
        [
            (doc_id, fingerprint % 2**64, group)
            for doc_id, fingerprint, group in find_near_duplicates(docs_df).collect()
        ],
        expected,
    )
    assert len({fingerprint for _, fingerprint, group in expected if group == 100}) > 1

    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated_df = drop_near_duplicates(docs_df.repartition(2))
    assert (
        deduplicated_df.columns == docs_df.columns
        and "Exchange"
        not in get_physical_plan(deduplicated_df).partition("SortMergeJoin")[0]
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(None,), (-5,), (3,), (4,), (4,), (5,), (100,), (200,), (2**62,)],
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
