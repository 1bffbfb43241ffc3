"""Pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input columns. Run it with `spark-submit corpus_pipeline.py DATA OUTPUT`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickweave.llm import jobs
from tickweave.llm.frames import unique_column_name
from tickweave.llm.line_chunks import remove_repeated_chunks
from tickweave.llm.mixing import apply_mix, plan_mix
from tickweave.llm.packing import pack_documents
from tickweave.llm.simhash import deduplicate_by_group, simhash_groups
from tickweave.plans.scratch import new_scratch_path, write_and_reload
from tickweave.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that score below the toxicity threshold. Null texts are scored as empty strings."""
    return docs.filter(
        jobs.train_toxicity_model(docs, sf_dir).score() < jobs.TOXICITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate multi-line chunks, keeping the first occurrence, and update `n_chars`.

    Rows whose text is null or becomes empty are retained.
    """
    spans_col = unique_column_name(docs, "removed_spans")
    cleaned_df = remove_repeated_chunks(docs, spans_col=spans_col).drop(spans_col)
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the smallest id. All texts without words form one group."""
    return deduplicate_by_group(docs, simhash_groups(docs, **jobs.SIMHASH))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target size. Duplicated rows keep their id."""
    return apply_mix(docs, plan_mix(docs, **jobs.MIX))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates and empty texts, and pack the pieces into sequences."""
    return pack_documents(docs, jobs.resolve_tokenizer_path(), **jobs.PACKING)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to `<output>/<stage>`.

    `output` must not already exist; it defaults to a directory under `spark.checkpoint.dir`. An empty
    input table produces empty results.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, mix and pack a corpus."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data, arguments.output)
