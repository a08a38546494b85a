"""Test the pipeline end to end on the sample documents, with synthetic cases injected."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS


def test_each_stage_drops_expected_documents_and_rerun_skips_completed_stages(
    spark, sample_dir, tmp_path
):
    docs, labels = (
        pq.read_table(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    clean_docs = (
        docs.to_pandas()
        .merge(labels.to_pandas())
        .query("toxic == 0 and quality == 1 and lang == 'en'")
    )
    clean_text = " ".join(reversed(" ".join(clean_docs.text).split()[:6000]))
    injected_texts = {-1: None, -2: "123", -3: "You 1d10t, you m0r0n!"}
    injected_texts |= {
        -4: clean_text.replace(" ", "", 1),
        -5: f"{clean_text} the",
        -6: clean_text,
    }
    injected_docs = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()],
        docs.schema,
    )
    pq.write_table(
        pa.concat_tables([docs, injected_docs]), tmp_path / "documents.parquet"
    )
    pq.write_table(labels, tmp_path / "labels.parquet")

    packed = corpus_pipeline.run(spark, tmp_path, tmp_path / "stages")
    results = [
        pq.read_table(tmp_path / "stages" / name) for name, _ in corpus_pipeline.STAGES
    ]
    ids_by_stage = [set(result["doc_id"].to_pylist()) for result in results]
    assert [max(ids & set(injected_texts)) for ids in ids_by_stage] == [
        -3,
        -4,
        -5,
        -6,
        -6,
    ]
    assert all(result.column_names == docs.column_names for result in results[:-1])
    assert (
        all(later <= earlier for earlier, later in zip(ids_by_stage, ids_by_stage[1:]))
        and ids_by_stage[-1] == ids_by_stage[-2]
    )
    assert len(set(clean_docs.doc_id) - ids_by_stage[1]) <= 0.01 * len(clean_docs)
    assert sorted(
        corpus_pipeline.run(spark, tmp_path, tmp_path / "stages").inputFiles()
    ) == sorted(packed.inputFiles())


@pytest.mark.parametrize("rows", [len(EDGE_CASE_TEXTS), 0])
def test_pipeline_handles_edge_case_and_empty_tables(spark, odd_docs, tmp_path, rows):
    odd_docs.limit(rows).fillna({"lang": "en"}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame(
        [(None, None), (4, 0)], "doc_id long, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    packed_doc_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, tmp_path).collect()
    }
    assert packed_doc_ids == ({None, 4, 5, 7, 8, 9, 2**62} if rows else set())
