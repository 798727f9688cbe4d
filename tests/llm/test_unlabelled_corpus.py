"""The corpus pipeline's quality stage without labels to learn from."""

from __future__ import annotations

import corpus_pipeline


def test_all_documents_stay_without_labels_of_both_classes(spark, tmp_path):
    docs = spark.range(20).selectExpr("id as doc_id", "concat('text ', id) as text")
    docs.selectExpr("doc_id", "1 as quality").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good(spark, docs, str(tmp_path)).count() == 20
