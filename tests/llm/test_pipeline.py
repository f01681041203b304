"""End-to-end pipeline tests on synthetic documents with injected low-quality and duplicate rows."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from commerce_marts.session import materialize
from tests.comparing import rows_of
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

CLEAN_ROWS = [
    (100 + seed, generate_text(100 + seed, 3 + 9 * seed), f"source{seed % 3}")
    for seed in range(30)
]
LOW_QUALITY_ROWS = [
    (200 + seed, generate_text(seed, 80).replace(" ", "$$$ "), "source0")
    for seed in range(10)
]
EXACT_DUPLICATE_ROW = (300, CLEAN_ROWS[20][1], "source1")
NEAR_DUPLICATE_ROW = (301, CLEAN_ROWS[29][1] + " one more", "source2")


def write_labels(output_dir) -> None:
    quality_by_id = {row[0]: 1 for row in CLEAN_ROWS + EDGE_CASE_ROWS} | {
        row[0]: 0 for row in LOW_QUALITY_ROWS[:6]
    }
    labels = pa.table(
        {"doc_id": list(quality_by_id), "quality": list(quality_by_id.values())}
    )
    pq.write_table(labels, output_dir / "labels.parquet")


def test_each_stage_outputs_expected_rows_and_preserves_schema(spark, tmp_path):
    write_labels(tmp_path)
    rows = [
        *EDGE_CASE_ROWS,
        *CLEAN_ROWS,
        *LOW_QUALITY_ROWS,
        EXACT_DUPLICATE_ROW,
        NEAR_DUPLICATE_ROW,
    ]
    results = [with_conflicting_columns(documents(spark, rows))]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path)), name))
    *tables, packed = results
    assert all(table.dtypes == tables[0].dtypes for table in tables)
    assert set(rows_of(tables[-1], "doc_id", "text")) <= {row[:2] for row in rows}

    raw, filtered, exact_deduped, near_deduped, mixed = (
        Counter(doc_id for (doc_id,) in rows_of(table, "doc_id")) for table in tables
    )
    assert set(raw - filtered) == {row[0] for row in LOW_QUALITY_ROWS}
    assert filtered - exact_deduped == Counter([1, 2, 4, EXACT_DUPLICATE_ROW[0]])
    assert exact_deduped - near_deduped == Counter([NEAR_DUPLICATE_ROW[0]])
    assert set(mixed) <= set(near_deduped) and mixed[CLEAN_ROWS[5][0]] == 2
    assert (
        Counter(doc_id for (doc_id,) in rows_of(packed.filter("piece = 0"), "doc_id"))
        == mixed
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_labels(tmp_path)
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
