"""Folding text variants to one key.

Category values and churn reasons arrive in many spellings: different
case, edge or doubled blanks, and composed or decomposed Unicode (NFC and
NFD).  The key is the value in Unicode NFKC form, trimmed, with each run of
white space made one space, then case-folded.  Spark has no NFKC function,
so the key is a vectorised pandas UDF; callers apply it to distinct values
only, never to every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_key(value: str | None) -> str | None:
    """The folded key of one value (also used by tests as the plain-Python rule)."""
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", value).split()).casefold()


def _make_variant_key():
    # Built inside a function so the UDF travels to executors by value and
    # needs no installed copy of this package there.

    def fold(value):
        import unicodedata as ud
        return " ".join(ud.normalize("NFKC", value).split()).casefold()

    @F.pandas_udf(T.StringType())
    def key(values: pd.Series) -> pd.Series:
        return values.map(fold, na_action="ignore")

    return key


_VARIANT_KEY = None


def variant_key(c: Column) -> Column:
    global _VARIANT_KEY
    if _VARIANT_KEY is None:
        _VARIANT_KEY = _make_variant_key()
    return _VARIANT_KEY(c)



