"""Tests for extracting span bytes when the input contains duplicate rows."""

from __future__ import annotations

import random

from pyspark.sql.functions import col, greatest, lit, when

from tests.llm.corpus import random_text
from tests.support import settings, collect_tuples
from tickweave.llm.frames import to_utf8_bytes
from tickweave.llm.repeated_spans import remove_repeated_spans
from tickweave.llm.spans import select_keyed_texts, with_excerpts


def test_excerpt_count_is_bounded_for_many_duplicate_rows(spark):
    docs = spark.range(0, 2000, 1, 4).select(
        lit(None).cast("long").alias("doc_id"), lit("abcdef").alias("text")
    )
    texts_df = select_keyed_texts(docs.checkpoint(), "doc_id", to_utf8_bytes("text"))
    spans_df = texts_df.select("doc", lit(1).alias("start"), lit(4).alias("end"))
    excerpts = collect_tuples(with_excerpts(spans_df, texts_df).select("text"))
    assert set(excerpts) == {(b"bcd",)} and 2 <= len(excerpts) <= 8


def test_detects_duplicates_across_partitions_when_third_text_shares_triggers(spark):
    duplicate_text = random_text(random.Random(3), 400)
    edited_text = "#".join(
        duplicate_text[start : start + 300]
        for start in range(0, len(duplicate_text), 300)
    )
    doc_id = greatest(col("id"), lit(1))
    text = when(doc_id == 1, duplicate_text).otherwise(edited_text)
    docs = spark.range(0, 3, 1, 3).select(doc_id.alias("doc_id"), text.alias("text"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        results = collect_tuples(remove_repeated_spans(docs).select("doc_id", "kept"))
    assert sorted(results) == [(1, b""), (1, b""), (2, edited_text.encode())]
