"""Token ids and decoded texts against the tokenizers library, on made-up and odd texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ondine.llm import queries
from ondine.llm.word_bpe import _merge_by_heap, _merge_by_scan, default_vocabulary, read_vocabulary, text_encoder

ODD = [None, "", " \n\t", "-" * 9000, "a" * 3000, "=-" * 40 + "!?" * 300, "Don't WE'LL we'Re", "ΑΣ ΑΣΑ İI ǅ", "éa 漢字 🙂🙂",
       "<|startoftext|>a<|endoftext|>b", "<|endoftext", "x<|endoftext|>́", "\x00\x1c a\x85b", "1234,5", "﻿a b"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(default_vocabulary())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def made_up_texts() -> list[str]:
    rng = random.Random(11)
    letters = "etaoinshrdlu ETA  .,!-'0123456789éßçœ" + "абв漢字🙂"
    return ["".join(rng.choices(letters, k=rng.randrange(300))) for _ in range(1500)]


def test_ids_equal_the_library(library):
    encode = text_encoder(read_vocabulary(default_vocabulary()))
    texts = [text or "" for text in ODD] + made_up_texts()
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(encode(text), "<u4").tolist() == expected.ids, text[:80]
    assert encode(None) == b""


def test_scan_and_heap_merge_alike():
    known = read_vocabulary(default_vocabulary())
    rng = random.Random(12)
    for _ in range(500):
        parts = [known.inner[ord(c)] for c in rng.choices("aeinorst-=", k=rng.randrange(1, 120))]
        assert _merge_by_scan(parts.copy(), known.ranks, known.joined) == _merge_by_heap(parts, known.ranks, known.joined)


def test_every_document_gets_digests(spark, library, tmp_path):
    rows = [*enumerate(ODD), (3, ODD[3]), (None, "no id")]
    spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, ids int, `a.b` string").write.parquet(
        f"{tmp_path}/documents.parquet")
    expected = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append((i, len(ids), hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest(),
                         hashlib.sha256(decoded.encode()).hexdigest()))
    found = queries.encoded_texts(spark, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_other_kinds_of_vocabulary_are_refused(tmp_path):
    with open(default_vocabulary(), encoding="utf-8") as file:
        text = file.read()
    assert '"Lowercase"' in text
    other = tmp_path / "other.json"
    other.write_text(text.replace('"Lowercase"', '"StripAccents"'), encoding="utf-8")
    with pytest.raises(ValueError, match="can't apply"):
        read_vocabulary(str(other))
