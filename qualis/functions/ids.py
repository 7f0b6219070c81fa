"""Result ids: SHA-256 of ``'<entity>-<binding>-<run millis>'`` folded into 100000-999999.

The digest is read as one unsigned big-endian integer and reduced modulo 900000.  Spark has no
256-bit integers, so the reduction is done eight hex digits at a time (Horner's rule), which
keeps every intermediate value below 2**53 in a 64-bit long.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_SPAN = 900000
ID_BASE = 100000


def result_id(text: Column) -> Column:
    """Column expression of the result id of ``text``."""
    digest = F.sha2(text, 256)
    value = F.lit(0).cast("long")
    for i in range(8):
        chunk = F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
        value = (value * F.lit(1 << 32) + chunk) % F.lit(ID_SPAN)
    return value + F.lit(ID_BASE)


def result_id_text(entity_id, ep_id, run_millis) -> Column:
    return F.concat_ws("-", F.lit(str(entity_id)), F.lit(str(ep_id)), F.lit(str(run_millis)))


def result_id_py(entity_id, ep_id, run_millis) -> int:
    """The same id computed in Python, for checks and small drivers."""
    digest = hashlib.sha256(f"{entity_id}-{ep_id}-{run_millis}".encode()).digest()
    return int.from_bytes(digest, "big") % ID_SPAN + ID_BASE
