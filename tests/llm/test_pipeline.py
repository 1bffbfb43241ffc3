"""End-to-end tests for the corpus pipeline that check the output of each stage."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from corpus_pipeline import STAGES, run
from tests.llm.corpus import CONFLICTING_COLUMNS, random_text
from tests.llm.test_packing import assert_packed
from tests.support import append_rows, read_input_rows


def test_each_stage_produces_expected_output(spark, small_dir, tmp_path):
    rng = random.Random(0)
    long_text = random_text(rng, 30_000)
    footer = "\n".join(random_text(rng, 8) for _ in range(30))
    # All of these texts are synthetic, including the toxic one.
    texts = {
        1000: f"{random_text(rng, 30)} you stupid, worthless idiot",
        1001: f"{random_text(rng, 60)}\n{footer}",
        1002: f"{random_text(rng, 60)}\n{footer}",
        1003: long_text,
        1004: f"{long_text} again",
        1005: None,
        1006: "",
    }
    rows = read_input_rows(small_dir, "documents") + [
        {"doc_id": doc_id, "text": text} for doc_id, text in texts.items()
    ]
    extra_columns = dict.fromkeys([*CONFLICTING_COLUMNS, "removed_spans"], "extra")
    documents = pa.Table.from_pylist([row | extra_columns for row in rows + rows[:3]])
    append_rows(tmp_path, "documents", documents)
    append_rows(tmp_path, "labels", pq.read_table(f"{small_dir}/labels.parquet"))

    pieces = run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    stage_outputs = [pq.read_table(tmp_path / "out" / name) for name, _ in STAGES[:-1]]
    assert all(output.schema.equals(documents.schema) for output in stage_outputs)
    filtered_ids, line_dedup_ids, near_dedup_ids, mixed_ids = (
        Counter(output["doc_id"].to_pylist()) for output in stage_outputs
    )

    non_toxic_ids = {
        row["doc_id"]
        for row in read_input_rows(small_dir, "labels")
        if not row["toxic"]
    }
    assert (
        1000 not in filtered_ids
        and non_toxic_ids | set(range(1001, 1007)) <= filtered_ids.keys()
    )
    line_dedup_rows = {row["doc_id"]: row for row in stage_outputs[1].to_pylist()}
    assert (
        line_dedup_ids == filtered_ids and line_dedup_rows[1001]["text"] == texts[1001]
    )
    assert (
        line_dedup_rows[1002]["n_chars"]
        == len(line_dedup_rows[1002]["text"])
        < len(texts[1002]) / 2
    )
    assert (
        1003 in near_dedup_ids
        and 1004 not in near_dedup_ids
        and max(near_dedup_ids.values()) == 1
    )
    assert mixed_ids.keys() <= near_dedup_ids.keys() and set(mixed_ids.values()) == {
        1,
        2,
    }
    assert_packed(
        pieces,
        list(
            zip(
                stage_outputs[3]["doc_id"].to_pylist(),
                stage_outputs[3]["text"].to_pylist(),
            )
        ),
        2048,
    )


def test_empty_input(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        append_rows(tmp_path, name, pq.read_table(f"{small_dir}/{name}.parquet")[:0])
    assert run(spark, str(tmp_path)).collect() == []
