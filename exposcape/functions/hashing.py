"""A portable seeded hash for repeatable sampling.

``seeded_hash(parts...)`` is the integer value of the first 15 hex digits of
the lower-case MD5 digest of the parts written as decimal text and joined by
``|``. It depends only on the values, never on partitioning or row order, and
any SQL engine with ``md5`` can reproduce it. Only strings and integers are
hashed; a coordinate is hashed as ``round(1e7 * x)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of bits in a hash value (15 hex digits).
HASH_BITS = 60


def _text(part) -> Column:
    if isinstance(part, Column):
        return part.cast("string")
    return F.lit(str(part))


def seeded_hash(*parts) -> Column:
    """60-bit hash of the parts, as BIGINT."""
    joined = F.concat_ws("|", *[_text(p) for p in parts])
    return F.conv(F.substring(F.md5(joined), 1, 15), 16, 10).cast("bigint")


def coord_key(x: Column) -> Column:
    """A coordinate in 1e-7 degree units, rounded half away from zero, for hashing."""
    return F.round(x * F.lit(1e7)).cast("bigint")
