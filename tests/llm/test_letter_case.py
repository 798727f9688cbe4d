"""Benchmark passages in capitals, in texts with letters whose lower case is longer."""

from __future__ import annotations

import random

import pandas as pd

from ondine.llm.decontamination import find_in, index_passages


def test_capitals_match_beside_a_dotted_capital_i():
    rng = random.Random(7)
    item = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(30))
    index = index_passages(pd.DataFrame({"item_id": [1], "part": [item]}))
    assert find_in(["\u0130zmir " + item.upper()], index) == [[(1, 6, 6 + len(item), 0)]]
