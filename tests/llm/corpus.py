"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "bucket component content copies count cut doc end floor group_key hits id key list mix_copies mix_key node "
    "removed_spans_cut removed_spans_cut_doc scope score signals size spans start target trusted vector weight"
).split()


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with intermediate columns."""
    return (
        make_df(spark, rows, schema)
        .repartition(3)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
    )


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate one line of random synthetic words."""
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        + "."
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: Hashable) -> Hashable:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
