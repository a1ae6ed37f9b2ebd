import os

from pyspark.sql import functions as F

import corpus_pipeline

from .rows import documents, odd_rows, prose, with_clashing_columns


def test_stages_hand_on_documents_and_pack_all_that_is_left(spark, tmp_path):
    rows = odd_rows() + [(100 + i, f"{prose(i, 60)} {i} ann{i}@example.org", "en", "web") for i in range(50)]
    documents(spark, rows).write.parquet(os.fspath(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, os.fspath(tmp_path))
    packed = {r[0] for r in found.select("doc_id").distinct().collect()}
    assert packed <= {r[0] for r in rows} and len(packed) > 30
    assert found.where("doc_id in (1, 2, 3, 7, 9)").count() == 0


def test_every_stage_takes_odd_and_empty_tables(spark, tmp_path):
    docs = with_clashing_columns(documents(spark, odd_rows()))
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, docs, os.fspath(tmp_path))
        assert stage(spark, docs.limit(0), os.fspath(tmp_path)).count() == 0
        if name != "packing":
            assert left.columns == docs.columns
            docs = left
        assert left.select(F.count("*")).first()[0] > 0
