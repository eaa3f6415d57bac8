"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
import re

import numpy as np
import pytest
import xxhash

from meterline.execution import create_local_df
from meterline.llm.components import connected_components
from meterline.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def find_near_duplicate_pairs(fingerprints, radius=2):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_duplicate_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_component_roots(
        fingerprints, find_near_duplicate_pairs(set(fingerprints))
    )
    doc_roots = [
        (doc_id, roots[fingerprint])
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, root in doc_roots
                    if root == roots[fingerprint]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def make_near_duplicate_rows():
    base_text = generate_text(7, 900)
    near_duplicates = [
        (10 + n, f"{base_text} {generate_text(n, n)}") for n in range(30)
    ]
    return [
        *make_edge_case_rows(),
        *near_duplicates,
        (5, base_text.title()),
        (6, "One  Two"),
        (7, "one\ttwo"),
        (None, base_text),
    ]


def test_groups_match_brute_force(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_near_duplicate_rows()),
        "fingerprint",
        "component_id",
    )
    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in near_duplicate_groups(docs_df).collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_duplicate_groups(make_near_duplicate_rows()), key=repr
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_near_duplicate_rows())
    )
    deduped_df = drop_near_duplicates(docs_df)
    expected = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, group_id in reference_duplicate_groups(
            make_near_duplicate_rows()
        )
        if doc_id == group_id
    }
    assert deduped_df.columns == docs_df.columns
    actual = [(row.doc_id, reference_simhash(row.text)) for row in deduped_df.collect()]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_document_text_is_shuffled_once(spark):
    plan = get_physical_plan(
        drop_near_duplicates(make_documents_df(spark, make_near_duplicate_rows())),
        "formatted",
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        sum(bool(re.search(r"\b(row|first)#", columns)) for columns in exchange_inputs)
        == 1
    )


@pytest.mark.parametrize(
    ("radius", "tile_rows", "parts"), [(2, 7, 1), (2, 2, 5), (3, 4096, 2)]
)
def test_edges_preserve_connected_components_regardless_of_tiling(
    spark, radius, tile_rows, parts
):
    rng, fingerprints = random.Random(1), [0, -1, -(2**63)]
    while len(fingerprints) < 400:
        fingerprint = (
            rng.choice(fingerprints) if rng.random() < 0.9 else rng.getrandbits(64)
        )
        for _ in range(rng.randint(1, 4)):
            fingerprint ^= 1 << rng.randrange(64)
        fingerprints.append((fingerprint + 2**63) % 2**64 - 2**63)
    fingerprints = set(fingerprints)
    fingerprints_df = create_local_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, radius, tile_rows, parts
    ).collect()
    assert reference_component_roots(fingerprints, edges) == reference_component_roots(
        fingerprints, find_near_duplicate_pairs(fingerprints, radius)
    )


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(100), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 500)),
        (7777, 7777),
    ]
    roots = connected_components(
        create_local_df(spark, edges, "node long, other long")
    ).collect()
    expected = reference_component_roots(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(roots) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
