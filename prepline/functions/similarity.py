"""Ratcliff/Obershelp similarity of two texts.

ratio(a, b) = 2*M / (len a + len b), where M counts the characters of the
matching blocks found recursively: take the longest common contiguous block
(ties: earliest in a, then earliest in b), then repeat on the parts left and
right of it.  No character is treated as junk.  The ratio is not symmetric.

The recursion has no SQL form, so it runs as an Arrow-batched pandas UDF.
Callers apply it only to distinct pairs that survive a native length bound
(``2*min(la, lb) >= t*(la + lb)`` is necessary for ratio >= t), which keeps the
Python work proportional to real candidates, not to table rows.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def ratio(a: str, b: str) -> float:
    """Similarity of ``a`` to ``b`` (plain Python, for small helpers and tests)."""
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


def _make_udf():
    """The ratio as a pandas UDF.  Built as a nested function so it is shipped to
    Python workers by value: executors need nothing but the standard library."""

    def ratio_batch(a: pd.Series, b: pd.Series) -> pd.Series:
        from difflib import SequenceMatcher as Matcher

        matcher = Matcher(None, "", "", autojunk=False)
        out = []
        for x, y in zip(a, b):
            if x is None or y is None:
                out.append(None)
                continue
            matcher.set_seqs(x, y)
            out.append(matcher.ratio())
        return pd.Series(out, dtype="float64")

    return pandas_udf(ratio_batch, DoubleType())


_UDF = None
# Bounds are compared with a little slack so pairs exactly at the threshold are
# never lost to floating-point rounding; the exact ratio decides them.
_SLACK = 1e-6


def similarity(a: Column, b: Column) -> Column:
    """Column expression for ratio(a, b)."""
    global _UDF
    if _UDF is None:
        _UDF = _make_udf()
    return _UDF(a, b)


def may_reach(a: Column, b: Column, threshold: float) -> Column:
    """Native length bound: False means ratio(a, b) < threshold for sure."""
    la, lb = F.length(a), F.length(b)
    return (F.lit(2.0) * F.least(la, lb)) >= F.lit(threshold) * (la + lb) - F.lit(_SLACK)


def edit_bound(a: Column, b: Column, threshold: float) -> Column:
    """Native edit-distance bound: the matching blocks form a common subsequence,
    and a common subsequence of length L leaves at least lev(a, b) edits, so
    2M <= la + lb - lev and ratio <= 1 - lev/(la + lb).  False means the ratio is
    below ``threshold`` for sure."""
    la, lb = F.length(a), F.length(b)
    return (la + lb - F.levenshtein(a, b)) >= F.lit(threshold) * (la + lb) - F.lit(_SLACK)
