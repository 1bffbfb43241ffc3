"""Jobs that run the corpus operators with production settings, each a function of `(spark, data_dir)`.

`data_dir` contains `documents.parquet`, `labels.parquet` and `embeddings.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from tickweave.llm.line_chunks import remove_repeated_chunks
from tickweave.llm.mixing import plan_mix
from tickweave.llm.neighbours import build_index, nearest_neighbours
from tickweave.llm.packing import pack_documents
from tickweave.llm.quality import score_quality
from tickweave.llm.repeated_spans import remove_repeated_spans
from tickweave.llm.secret_scan import (
    PATTERNS,
    TAGGED_KIND,
    find_secrets,
    fit_secret_tagger,
)
from tickweave.llm.simhash import simhash_groups
from tickweave.llm.stable_hashing import near_duplicate_vectors
from tickweave.llm.toxicity import ToxicityModel, fit_toxicity
from tickweave.sources.tables import get_table_path

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3
# Labels are held out for evaluation by the CRC32 of the id. Each pair is (number of folds, held-out fold).
QUALITY_FOLD = (3, 1)
TOXICITY_FOLD = (4, 2)
SIMHASH = {"shingle_words": 3, "max_distance": 2}
MIX = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}
PACKING = {"capacity": 2048, "end_id": 0}
TOKENIZER = "word_bpe_49k.json"


def dimension_scan_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's near-duplicates (same label, cosine similarity >= 0.93) and the cluster they form."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), 0.93, group_col="label"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using positives outside the held-out third."""
    labels = read_corpus_table(spark, data_dir, "labels")
    train_positives = labels.filter(
        (col("quality") == 1) & ~_is_held_out(*QUALITY_FOLD)
    )
    scores, _ = score_quality(
        read_corpus_table(spark, data_dir, "documents"), train_positives
    )
    return _to_predictions(scores, QUALITY_FOLD, QUALITY_THRESHOLD)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 400+ bytes and return per-document counts and a hash of the remaining text."""
    deduplicated = remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=400
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a hash of the pattern matches."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(docs, fit_secret_tagger(docs)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans(TAGGED_KIND)).cast("long").alias("n_tagged"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove multi-line chunks that occur earlier in the corpus and return the cleaned text and removed spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    cleaned = remove_repeated_chunks(
        docs.select("doc_id", "text", n_bytes.alias("n_bytes"))
    )
    return cleaned.select(
        "doc_id",
        "text",
        "n_bytes",
        (col("n_bytes") - n_bytes).alias("n_removed"),
        "removed_spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words sampled per document, with source weights 3, 1, 2, ... and a budget of 150% of the corpus."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), **MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over 3-word shingles and cluster by Hamming distance of at most 2."""
    groups = simhash_groups(read_corpus_table(spark, data_dir, "documents"), **SIMHASH)
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens and return the position of each piece."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(tokenizer_dir),
        **PACKING,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, without using labels from the held-out quarter."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = docs.select(
        "doc_id", train_toxicity_model(docs, data_dir).score().alias("score")
    )
    return _to_predictions(scores, TOXICITY_FOLD, TOXICITY_THRESHOLD)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `docs`, using the labels in `data_dir` outside the held-out fold."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~_is_held_out(*TOXICITY_FOLD)))


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in `data_dir`."""
    return spark.read.parquet(get_table_path(data_dir, name))


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def _is_held_out(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _to_predictions(
    scores: DataFrame, fold: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out(*fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
