"""Deterministic hash sharding by athlete id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MD5_HEX_DIGITS = 32
_LIMB_HEX_DIGITS = 8


def compute_shard_id(id_col: str, num_shards: int) -> Column:
    """Compute the MD5 digest of ``id_col``, as a 128-bit integer, modulo ``num_shards``.

    The result depends only on the id, so shard assignment is stable across tools and runs.
    The remainder is computed 32 bits at a time to avoid 64-bit overflow. If ``num_shards`` is a
    power of two, only the low 32 bits are needed.
    """
    if not 0 < num_shards < 2**31:
        raise ValueError("the shard count must be a positive 32-bit integer")
    remainder = "0L"
    limb_starts = range(1, _MD5_HEX_DIGITS, _LIMB_HEX_DIGITS)
    for limb_start in (
        limb_starts if 16**_LIMB_HEX_DIGITS % num_shards else limb_starts[-1:]
    ):
        limb = f"substring(md5({id_col}), {limb_start}, {_LIMB_HEX_DIGITS})"
        shifted = f"{remainder} * {16**_LIMB_HEX_DIGITS}"
        remainder = f"(({shifted} + bigint(conv({limb}, 16, 10))) % {num_shards})"
    return F.expr(f"int({remainder})")
