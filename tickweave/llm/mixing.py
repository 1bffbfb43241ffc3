"""Mix sources to target weights using weighted sampling without replacement, in plain Spark SQL.

Each source is first repeated for as many full epochs as fit in its target. The remainder is sampled with
the method of Efraimidis and Spirakis (2006): each document gets an exponential key divided by its quality
weight, and documents are selected in key order until their cumulative size reaches the remainder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tickweave.llm.frames import (
    unique_column_name,
    materialise,
    text_or_empty,
    with_prefix_sum,
)
from tickweave.plans.lookups import join_null_safe, apply_join_hint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# ASCII symbols that are rare in prose but common in markup, tables and spam.
NOISE_PATTERN = r"[!#$%&*+<=>@\\^_|~]+"
MIN_QUALITY = 1e-12

SourceWeights = Mapping[str | None, float] | Sequence[float]


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text_col), lit(WORD_PATTERN)).cast("long")


def heuristic_quality_score(text_col: str = "text") -> Column:
    """Return a cheap quality weight: 1 for plain prose, falling to 0.5 at one `NOISE_PATTERN` match per 50 bytes."""
    text = text_or_empty(text_col)
    return 1 / (
        1 + 50.0 * regexp_count(text, lit(NOISE_PATTERN)) / (octet_length(text) + 1)
    )


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute the number of copies of each document to include in the mix.

    A total of `budget` times the corpus size is allocated to sources by `weights`: either a mapping from source
    name to weight, with 0 for unlisted sources, or a sequence cycled over the sources in code point order, nulls
    last. Each target is capped at `max_epochs` times the source size, and the excess is redistributed by weight.
    `size` defaults to `word_count` and `quality` to `heuristic_quality_score`.

    Returns one row per input row: the id, `source`, `size`, `source_size`, the source's `target`,
    `copies`, `taken` (copies times size) and a hash of the text as `content`. Documents are never split, so
    a source misses its target by at most half a document. The result is deterministic given the rows and `seed`.

    A null source forms its own group. A null or negative size counts as 0, and a source of size 0 gets no
    copies. Documents with null, NaN or non-positive quality are sampled last. Duplicate rows get the same
    sampling key and are counted separately. Other columns are ignored.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("budget and max_epochs must not be negative.")
    size = word_count(text_col) if size is None else size
    quality = nanvl(
        (heuristic_quality_score(text_col) if quality is None else quality).cast(
            "double"
        ),
        lit(0.0),
    )
    df = docs.select(
        col(id_col).alias("id"),
        col(source_col).cast("string").alias("source"),
        xxhash64(text_or_empty(text_col)).alias("content"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        least(greatest(quality, lit(MIN_QUALITY)), lit(1 / MIN_QUALITY)).alias(
            "quality"
        ),
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "id", "content"), 12) + 0.5
    ) / 2.0**52
    df = materialise(
        df.withColumn("key", -log(uniform) / col("quality")).drop("quality")
    )
    sources = df.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sources = materialise(
        _with_target_sizes(
            sources.withColumn("weight", _source_weight(weights)), budget, max_epochs
        )
    )

    # The density of log(key) never exceeds 1/e, regardless of the quality weights, so a source of n
    # documents is split into buckets of fewer than sqrt(n) documents each.
    df = join_null_safe(df, apply_join_hint(sources, sources.count()), ["source"])
    df = df.withColumn("bucket", floor(log("key") * sqrt("documents")))
    df = with_prefix_sum(df, "before", col("size"), "source", ["key", "id", "content"])

    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    is_sampled = col("before") + col("size") / 2 < col("target") - full_epochs * col(
        "source_size"
    )
    copies = full_epochs + is_sampled.cast("long")
    plan_columns = [copies.alias("copies"), (copies * col("size")).alias("taken")]
    return df.select(
        col("id").alias(id_col),
        "source",
        "size",
        "source_size",
        "target",
        *plan_columns,
        "content",
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Replicate each document as many times as `plan_mix` specifies. Copies keep all columns, including the id.

    Rows with the same id, source and text share a join key, so each gets the rounded mean of their
    copy counts.
    """
    key = unique_column_name(docs, "mix_key")
    copies = unique_column_name(docs, "mix_copies")

    def build_join_key(source: Column, content: Column) -> Column:
        return struct(
            col(id_col).alias("id"), source.alias("source"), content.alias("content")
        )

    counts = plan.groupBy(build_join_key(col("source"), col("content")).alias(key))
    counts = counts.agg(F.round(avg("copies")).cast("int").alias(copies)).filter(
        col(copies) > 0
    )
    keyed = docs.withColumn(
        key,
        build_join_key(
            col(source_col).cast("string"), xxhash64(text_or_empty(text_col))
        ),
    )
    return (
        keyed.join(counts, key)
        .withColumn(copies, explode(sequence(lit(1), copies)))
        .drop(key, copies)
    )


def _source_weight(weights: SourceWeights) -> Column:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("weights must hold at least one number, and no negative one.")
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), value)
            for name, value in zip(weights, values)
        ]
        return coalesce(*cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit(values), source_index % len(values))


def _with_target_sizes(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by water-filling, in a single pass over one row per source.

    Sources reach their caps in order of cap per unit weight. Assuming a prefix of them is capped gives the rest
    a share per unit weight, and the largest such share is the one iterative redistribution would converge to.
    """
    cap = col("source_size") * float(max_epochs)
    cap_per_weight = try_divide(cap, "weight")
    global_window = Window.partitionBy()
    preceding = Window.orderBy(cap_per_weight, "source").rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining = Window.orderBy(cap_per_weight.desc(), desc("source")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    allocated = coalesce(F.sum(when(col("weight") > 0, cap)).over(preceding), lit(0.0))
    unallocated = float(budget) * F.sum("source_size").over(global_window) - allocated
    shares = sources.withColumn(
        "share", try_divide(unallocated, F.sum("weight").over(remaining))
    )
    level = coalesce(F.max("share").over(global_window), lit(0.0))
    return shares.select(
        "source",
        "source_size",
        "documents",
        least(cap, level * col("weight")).alias("target"),
    )
