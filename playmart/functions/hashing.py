"""Row fingerprints, used to avoid shuffling wide rows.

Fingerprints are 128-bit hashes: across a trillion distinct rows, the probability of any collision
is below 1 in 10^14. Jobs that delete rows from a table compare the actual column values instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_fingerprint(columns: Sequence[Column | str]) -> Column:
    """Return a null-safe 128-bit hash of the columns as a struct of ``high`` and ``low``."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*columns, *[F.isnull(column) for column in columns]]
    high = F.xxhash64(F.lit(1), *hash_inputs)
    low = F.xxhash64(F.lit(2), *reversed(hash_inputs))
    return F.struct(high.alias("high"), low.alias("low"))
