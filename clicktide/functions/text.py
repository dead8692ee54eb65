"""Search-text normalization: Unicode NFC, outer white space trimmed, lower case.

Spark has no built-in Unicode normalization, so NFC runs in a vectorized
pandas UDF (Arrow batches).  Callers apply it to distinct raw texts after a
map-side pre-aggregation, so the Python step sees each distinct text once per
partition instead of every event.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space trimmed from both ends of a query: space, tab, line breaks.
QUERY_WHITESPACE = " \t\n\r\f\v"


@F.pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC form of each text (NULL stays NULL)."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else None)


def normalize_query(text: Column | str) -> Column:
    """NFC, trim spaces/tabs/line breaks at both ends, lower-case; '' becomes NULL."""
    c = F.col(text) if isinstance(text, str) else text
    ascii_only = c.rlike(r"^[\x00-\x7F]*$")
    composed = F.when(ascii_only, c).otherwise(nfc(c))
    trimmed = F.lower(F.trim(composed, F.lit(QUERY_WHITESPACE)))
    return F.when(trimmed != "", trimmed)
