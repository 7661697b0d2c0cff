"""A filter of fixed size for ids, to keep rows out of a shuffle that a join would drop anyway."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 4 MB, whatever the number of ids. With very many ids it lets all pass.
BITS = 1 << 25


def id_filter(ids: DataFrame, column: str = "id") -> np.ndarray:
    """The filter's words, for `passes`. Null ids don't pass."""
    spot = F.pmod(F.col(column), F.lit(BITS))
    words = ids.where(F.col(column).isNotNull()).groupBy(F.shiftright(spot, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod({column}, 64) as int))")).alias("bits")).toArrow()
    out = np.zeros(BITS // 64, dtype=np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def passes(words: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which ids may be among those of the filter; every id that is does pass."""
    spot = np.mod(ids, BITS)
    return (words[spot >> 6] >> (spot & 63).astype(np.uint64)) & np.uint64(1) == 1
