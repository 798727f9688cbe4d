"""French-aware text analysis as Spark column expressions.

Text is lower-cased, accents are folded (a letter loses its combining marks after
canonical decomposition; ``œ`` becomes ``oe`` and ``æ`` becomes ``ae``), then split into
maximal runs of Unicode letters and digits. Elision particles and common stop words are
dropped; there is no stemming. The folding table is derived from the Unicode database
at import time (every character whose canonical decomposition is one base character
plus marks), so it is a rule, not a hand-written list, and it runs JVM-side as a single
``translate``.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elision particles and stop words removed from French search tokens.
STOP_WORDS = (
    "l", "d", "j", "m", "n", "s", "t", "c", "qu", "jusqu", "lorsqu", "puisqu",
    "le", "la", "les", "un", "une", "des", "du", "de", "et", "ou", "a", "au", "aux",
    "en", "sur", "sous", "dans", "par", "pour", "avec", "sans", "ce", "est",
)

# Ligatures written as two letters after folding.
LIGATURES = (("œ", "oe"), ("æ", "ae"))

TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def _strip_marks(text: str) -> str:
    return "".join(ch for ch in unicodedata.normalize("NFD", text)
                   if not unicodedata.combining(ch))


def fold_text(text: str) -> str:
    """Python form of the folding (lower case, marks removed, ligatures expanded)."""
    out = _strip_marks(text.lower())
    for lig, rep in LIGATURES:
        out = out.replace(lig, rep)
    return out


@functools.lru_cache(maxsize=1)
def fold_table() -> tuple[str, str]:
    """(source, target) strings for ``translate``: each precomposed character whose
    decomposition is a single base character plus combining marks maps to that base.
    Hangul syllables decompose into letters, not marks, and are left alone."""
    src, dst = [], []
    for cp in range(0x80, 0x30000):
        ch = chr(cp)
        if 0xAC00 <= cp <= 0xD7A3 or unicodedata.category(ch).startswith("M"):
            continue
        folded = _strip_marks(ch)
        if folded != ch and len(folded) == 1:
            src.append(ch)
            dst.append(folded)
    return "".join(src), "".join(dst)


def fold(text) -> Column:
    """Lower-case and fold accents of a text column, JVM-side."""
    src, dst = fold_table()
    t = F.translate(F.lower(text), src, dst)
    t = F.regexp_replace(t, r"\p{M}+", "")
    for lig, rep in LIGATURES:
        t = F.replace(t, F.lit(lig), F.lit(rep))
    return t


def tokens(text) -> Column:
    """Search tokens of a text column: folded, split, stop words removed."""
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    raw = F.regexp_extract_all(fold(text), F.lit(TOKEN_PATTERN), 0)
    return F.filter(F.coalesce(raw, F.array().cast("array<string>")),
                    lambda tok: ~F.array_contains(stop, tok))


def analyze_terms(terms) -> list[str]:
    """Tokens of user query terms, in order, repeats removed (Python side, tiny input)."""
    import regex
    out: list[str] = []
    for term in terms:
        for tok in regex.findall(TOKEN_PATTERN, fold_text(term)):
            if tok not in STOP_WORDS and tok not in out:
                out.append(tok)
    return out
