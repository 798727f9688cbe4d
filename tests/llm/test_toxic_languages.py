"""Categories of the toxicity chain when toxic documents come in many languages."""

from __future__ import annotations

from ondine.llm import queries


def test_every_toxic_label_has_a_category(spark, tmp_path):
    """Made-up tables: ten languages and rows without one; toxic texts hold a word of their language."""
    docs = spark.range(2200).selectExpr("id as doc_id", "if(id % 11 = 10, null, concat('l', id % 11)) as lang", "id div 11 % 4 = 0 as bad")
    docs.selectExpr("doc_id", "lang", "concat('some words', if(bad, concat(' ', doc_id % 11, 'vile'), '')) as text").write.parquet(
        f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "int(bad) as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    found = queries.document_toxicity(spark, str(tmp_path)).join(docs, "doc_id").where("bad").collect()
    assert len(found) == 550
    for row in found:
        chances = row.asDict()
        assert max(chances[c] for c in chances if c.startswith("toxic_")) >= 0.5
