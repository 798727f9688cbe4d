"""Languages whose rows are copies of a few texts."""

from __future__ import annotations

from ondine.llm.language_id import fit_languages


def test_languages_of_few_texts_are_learned(spark):
    """Made-up rows: 20 languages, each with 1500 copies of one text."""
    rows = spark.range(30000).selectExpr("concat('l', id % 20) as lang", "concat('text of language ', id % 20) as text")
    assert len(fit_languages(rows).languages) == 20
