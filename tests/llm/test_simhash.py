"""Test SimHash grouping and connected components against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from foldwise.llm.components import EDGE_SCHEMA, find_component_roots, build_star_edges
from foldwise.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import DOCS_SCHEMA, keeps_clashing_columns, edge_case_rows, words


def fingerprint(text, shingle_size=4):
    tokens = (text or "").encode().lower().split()
    shingles = [
        tokens[i : i + shingle_size]
        for i in range(max(len(tokens) - shingle_size + 1, 1))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles if s]
    bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return sum(1 << bit for bit in bits)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_groups(rows, max_distance=4):
    hashes = [fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (hashes[a] ^ hashes[b]).bit_count() <= max_distance
    ]
    components = reference_components(range(len(rows)), edges)
    return Counter(
        (
            doc_id,
            hashes[i],
            min({rows[j][0] for j in components[i]} - {None}, default=None),
        )
        for i, (doc_id, _) in enumerate(rows)
    )


def actual_groups(docs, **settings):
    rows = group_near_duplicates(docs, **settings).collect()
    return Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    )


def near_duplicate_chains():
    """Generate clusters of chained near-duplicates, each a one-word edit of an earlier text."""
    rng, texts = random.Random(1), []
    for _ in range(4):
        cluster = [words(rng, 250)]
        for _ in range(50):
            edited = list(rng.choice(cluster[-4:]))
            edited[rng.randrange(250)] = "edit"
            cluster.append(edited)
        texts += [" ".join(tokens) for tokens in cluster]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "settings",
    [{}, {"tile_size": 3}, {"max_distance": 6, "key_blocks": 1}],
    ids=["default", "tiled", "single_blocks"],
)
def test_groups_match_brute_force(frame, many_slices, settings):
    rows = near_duplicate_chains()
    expected = expected_groups(rows, settings.get("max_distance", 4))
    assert 4 <= len({component_id for _, _, component_id in expected}) < 100
    assert actual_groups(frame(rows, DOCS_SCHEMA), **settings) == expected


def test_handles_edge_cases(odd_docs, no_docs):
    assert actual_groups(odd_docs) == expected_groups(edge_case_rows())
    assert drop_near_duplicates(no_docs).collect() == []


def test_dedup_keeps_one_row_per_group(odd_docs):
    deduped = drop_near_duplicates(odd_docs).collect()
    assert Counter(row.doc_id for row in deduped) == Counter(
        [1, 4, 5, 6, 8, 8, -9, None]
    )
    assert keeps_clashing_columns(deduped)


def test_heavily_duplicated_text_forms_one_group(frame):
    rows = [(doc_id, "the same few words again") for doc_id in range(5, 3_005)] + [
        (0, "other")
    ]
    groups = group_near_duplicates(frame(rows, DOCS_SCHEMA)).collect()
    assert Counter(row.component_id for row in groups) == {5: 3_000, 0: 1}
    assert sorted(row.doc_id for row in groups if row.is_first) == [0, 5]


def test_finds_components_in_path_star_and_sparse_graphs(frame, many_slices):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(1_000, leaf) for leaf in range(1_001, 2_500)]
    edges += [tuple(rng.sample(range(-400, -1), 2)) for _ in range(200)]
    edge_rows = [
        np.concatenate(build_star_edges(np.array([a]), np.array([b]))).tolist()
        for a, b in edges
    ]
    roots = dict(
        find_component_roots(frame(edge_rows, EDGE_SCHEMA))
        .select("node", "root")
        .collect()
    )
    components = reference_components({node for edge in edges for node in edge}, edges)
    for component in {
        id(component): component for component in components.values()
    }.values():
        (root,) = {roots.get(node, node) for node in component}
        assert root in component
