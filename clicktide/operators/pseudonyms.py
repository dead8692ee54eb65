"""Keyed pseudonyms: the same text gets the same key, and only the holder of the secret can compute it.

A key is the HMAC-SHA-256 of the text, put together from Spark's own hash
functions.  The secret reaches the executors as the result of a subquery, so
that neither plans nor event logs show it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 64


def pseudonymize(df: DataFrame, secret: str, keys: Mapping[str, str]) -> DataFrame:
    """Replace text columns by keys, named by ``keys`` (column: its new name); other columns stay.

    NULL stays NULL, and every other text, also an empty one, has a key of its
    own.  Equal texts of different columns get different keys.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    padded = hashlib.sha256(secret.encode()).digest().ljust(BLOCK_BYTES, b"\0")
    pads = df.sparkSession.createDataFrame([tuple(bytearray(b ^ pad for b in padded) for pad in (0x36, 0x5C))], "inner binary, outer binary")
    inner, outer = pads.select("inner").scalar(), pads.select("outer").scalar()

    def key(column: str) -> Column:
        text = F.concat(F.lit(f"{column}:").cast("binary"), F.col(column).cast("binary"))
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)

    return df.select(*[key(c).alias(keys[c]) if c in keys else F.col(c) for c in df.columns])
