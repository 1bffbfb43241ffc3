"""Tests for SimHash fingerprints, near-duplicate edges and connected components against an all-pairs reference."""

from __future__ import annotations

import random
import re
from itertools import combinations, pairwise

import pytest
import xxhash

from tests.llm.corpus import random_text, reference_connected_components, table
from tests.support import assert_rows_equal, make_df, read_input_rows, collect_tuples
from tickweave.llm.components import connected_components
from tickweave.llm.jobs import simhash_near_dedup
from tickweave.llm.simhash import (
    fingerprint,
    link_near_fingerprints,
    deduplicate_by_group,
    simhash_groups,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\x0b",
        "One",
        "Two  WORDS",
        "É é x\x1cy z",
        "a b c d",
        "a b " * 40_000 + "c",
    ],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) == reference_simhash(text)


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(0, 32), (1, 32), (2, 1), (2, 4), (2, 1000), (3, 4)]
)
def test_signature_blocking_matches_all_pairs_clusters(spark, distance, bucket_rows):
    rng, fingerprints = random.Random(distance), set()
    for centre in [0, -1, *(rng.getrandbits(63) for _ in range(12))]:
        for _ in range(rng.randint(2, 40)):
            flipped = centre ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 3))
            )
            fingerprints.add((flipped + 2**63) % 2**64 - 2**63)
    edges = collect_tuples(
        link_near_fingerprints(
            make_df(spark, zip(fingerprints), "node long"), distance, bucket_rows
        )
    )
    assert reference_connected_components(fingerprints, edges) == reference_clusters(
        {value: value for value in fingerprints}, distance
    )


def test_connected_components_on_path_and_star_graphs(spark):
    shuffled_nodes = random.Random(0).sample(range(1000, 3000), 2000)
    edges = [
        *pairwise(range(500)),
        *pairwise(shuffled_nodes),
        *((9000, leaf) for leaf in range(5000, 8000)),
        (7, 7),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows_equal(
        connected_components(make_df(spark, edges, "a long, b long").repartition(8)),
        expected.items(),
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    rng = random.Random(2)
    long_text = random_text(rng, 20_000)
    duplicate_text = random_text(rng, 50)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, long_text),
        (5, long_text.replace("a", "A") + " more"),
        (6, duplicate_text),
        (6, duplicate_text),
    ]
    rows += [
        (6, duplicate_text.replace(" ", "  ")),
        (None, duplicate_text),
        (6, "another text"),
        (None, "no id at all"),
    ]
    docs = table(spark, rows)
    groups_df = simhash_groups(docs)
    expected = [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 4),
        (6, 6),
        (6, 6),
        (6, 6),
        (None, 6),
        (6, 6),
        (None, None),
    ]
    assert_rows_equal(groups_df.select("doc_id", "component_id"), expected)
    deduplicated_df = deduplicate_by_group(docs, groups_df)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id"), zip([1, 4, 6, 6, None]))


def test_empty_input(spark):
    assert simhash_groups(table(spark, [])).collect() == []


def test_job_on_sample_documents(spark, small_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_input_rows(small_dir, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in reference_clusters(fingerprints).items()
    ]
    assert_rows_equal(simhash_near_dedup(spark, small_dir), expected)
