"""End-to-end corpus pipeline tests on synthetic documents, including low-quality text and PII."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import make_documents_df, make_edge_case_rows, collect_tuples
from tests.llm.test_quality import generate_low_quality_text


@pytest.fixture
def run_on(spark, tmp_path, monkeypatch):
    """Provide a pipeline runner that returns each stage's input and the sorted output chunks."""
    stage_inputs = {}

    def wrap_stage(name, stage):
        def run_stage(session, docs, directory):
            stage_inputs[name] = docs.orderBy(
                "_metadata.file_name", "_metadata.row_index"
            ).toArrow()
            return stage(session, docs, directory)

        return name, run_stage

    def run(rows, labels):
        docs = make_documents_df(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        )
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        labels_table = pa.table(
            {"doc_id": list(labels), "quality": list(labels.values())}
        )
        pq.write_table(labels_table, tmp_path / "labels.parquet")
        stages = [wrap_stage(*stage) for stage in corpus_pipeline.STAGES]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        chunks = corpus_pipeline.run(spark, str(tmp_path))
        assert all(
            table.column_names == docs.columns for table in stage_inputs.values()
        )
        return stage_inputs, sorted(
            collect_tuples(chunks, "sequence_id", "offset", "start", "doc_id")
        )

    return run


def test_pipeline_applies_all_stages(run_on):
    rng = random.Random(2)
    rows = make_edge_case_rows(n_plain=120, long_words=5000)
    rows += [(2000 + n, generate_low_quality_text(rng), "s0") for n in range(40)]
    rows.append((3000, rows[2][1] + " Then more.", "s1"))
    rows.append((3001, f"{rows[3][1]} a@b.example {rows[4][1]}", "s2"))
    stage_inputs, chunks = run_on(
        rows, dict.fromkeys(range(80), 1) | dict.fromkeys(range(2000, 2030), 0)
    )
    ids = {name: table["doc_id"].to_pylist() for name, table in stage_inputs.items()}

    assert not any(2000 <= (doc_id or 0) < 3000 for doc_id in ids["near_duplicates"])
    dropped = Counter(ids["near_duplicates"]) - Counter(ids["personal_data"])
    assert dropped.keys() - {(1 << 63) - 1} == {1, 1005, 3000}

    before, after = (
        stage_inputs[s].sort_by("doc_id").to_pylist()
        for s in ("personal_data", "mixing")
    )
    [changed] = [new for old, new in zip(before, after, strict=True) if old != new]
    assert " [EMAIL] " in changed["text"] and changed["n_chars"] == len(changed["text"])

    assert max(Counter(ids["packing"]).values()) > 1 and set(ids["packing"]) < set(
        ids["mixing"]
    )
    assert [doc_id for *_, start, doc_id in chunks if start == 0] == ids["packing"]
    sources = stage_inputs["packing"]["source"].to_pylist()
    first_half = sources[: len(sources) // 2]
    second_half = sources[len(sources) // 2 :]
    assert first_half.count("s0") > second_half.count("s0") > 0


def test_pipeline_handles_empty_input(run_on):
    assert run_on([], {1: 1})[1] == []
