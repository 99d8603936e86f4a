from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from callsieve.llm import jobs
from callsieve.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    near_duplicate_groups,
)
from callsieve.sources.scratch import scratch_table
from callsieve.sources.tables import create_small_df
from tests.builders import settings
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_components(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = find_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), 3)
    )
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids = [
            other_id
            for (other_id, _), value in zip(rows, fingerprints)
            if value in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(ids, default=None)


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(3, 256), (3, 2), (4, 20), (0, 256)]
)
def test_hamming_edges_yield_brute_force_components_with_skewed_buckets(
    spark, max_distance, bucket_size
):
    rng, values = random.Random(max_distance), set()
    for bits in (
        range(64),
        range(64),
        range(32),
        range(40, 64),
        range(0, 64, 3),
        range(16),
        range(56, 64),
    ):
        centre = rng.getrandbits(64)
        for _ in range(80):
            values.add(
                (centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(8))))
                - 2**63
            )
    fingerprints_df = create_small_df(
        spark, [(value,) for value in values], "fingerprint long"
    )
    edges = build_hamming_edges(fingerprints_df, max_distance, bucket_size).collect()
    assert find_components(values, edges) == find_components(
        values, find_pairs_within_distance(values, max_distance)
    )


@pytest.fixture(scope="module")
def rows():
    original = generate_text(1, 3000)
    return [
        *make_edge_case_rows(),
        (7, original),
        (5, original + " tail"),
        (6, original.replace(" ", "\t ")),
        (None, original),
    ]


def test_groups_match_brute_force_for_edge_cases(spark, rows):
    actual = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    components = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ]
    assert_same_rows(components, expected_components(rows))
    assert {row.component_id for row in actual if row.doc_id in (5, 6, 7)} == {5}


def test_keeps_one_row_per_group(spark, rows, cluster_like):
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = [5, 900, *range(903, 911), 950, 951, 951, None]
    assert_same_rows(
        [(row.doc_id,) for row in deduplicated], [(doc_id,) for doc_id in expected]
    )
    assert_extra_columns_preserved(deduplicated)


def test_probes_and_documents_are_not_broadcast(spark, sample_dir, written_plans):
    scratch_table(jobs.near_duplicates(spark, sample_dir))
    assert set(
        re.findall(r"(\w+Join) \[open_bit.*, Inner", "".join(written_plans))
    ) == {"SortMergeJoin"}
    assert re.findall(r"(\w+Join) \[fingerprint#\w+, _salt", written_plans[-1]) == [
        "SortMergeJoin"
    ]


def test_only_hot_keys_are_broadcast_for_near_duplicate_chain(spark, written_plans):
    """The chain spans many Arrow batches, so resolving its components requires joins."""
    words = generate_text(1, 450).split()
    near_duplicates = [
        (start, " ".join(words[start : start + 400])) for start in range(40)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        deduplicated_df = scratch_table(
            drop_near_duplicates(documents(spark, near_duplicates))
        )
    joins = set(re.findall(r"(\w+Join) \[(\w+)", "".join(written_plans)))
    assert {key for join, key in joins if join.startswith("Broadcast")} == {"open_bit"}
    assert {"high", "low", "component", "fingerprint", "doc"} <= {
        key for _, key in joins
    }
    expected_ids = {
        (component,) for _, _, component in expected_components(near_duplicates)
    }
    assert_same_rows(deduplicated_df.select("doc_id").collect(), expected_ids)


def test_job_matches_brute_force(spark, sample_dir):
    docs = (
        jobs.read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in expected_components(docs)
    ]
    assert_same_rows(jobs.near_duplicates(spark, sample_dir).collect(), expected)
