"""Work on policy keys that stays small however many policies there are.

Few policies have claims, and most keys occur once. So policies without claims
need no shuffle to meet them, and adding up by key shrinks nothing before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to so many claims, their totals are small enough for Spark to send them to every task.
FEW_CLAIMS = 1_000_000
#: The largest map of claimed keys has 2 ** 28 bits (32 MB); a fuller one only lets more policies through.
MAX_MAP_BITS = 28
#: Keys that one task adds up at once.
KEYS_PER_TASK = 500_000


def split_by_claims(policies: DataFrame, claims: DataFrame, keyed: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """The policy rows whose key may have claims, and the rest: rows without a key or surely without claims.

    All tasks get a map with a bit for each hashed key of the claims. With few claims every key may have some,
    and there is no rest (None) if the policies are ``keyed``, that is no row lacks its key.
    """
    key, n = F.col("IDpol"), claims.count()
    if n <= FEW_CLAIMS:
        return (policies, None) if keyed else (policies.where(key.isNotNull()), policies.where(key.isNull()))
    slot = F.shiftrightunsigned(F.xxhash64(key), 64 - min(MAX_MAP_BITS, (8 * n).bit_length()))
    place = slot.bitwiseAND(F.lit(32767))
    pages = claims.where(key.isNotNull()).groupBy(F.shiftright(slot, 15).alias("_page")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    # The map's bytes as numbers of eight bytes, first byte highest: a policy's bit is found without any text.
    number = lambda i: F.conv(F.hex(F.substring("_bits", 8 * i + 1, F.lit(8))), 16, -10).cast("long")
    pages = pages.select("_page", F.transform(F.sequence(F.lit(0), F.lit(511)), number).alias("_bits"))
    bit = F.getbit(F.get("_bits", F.shiftright(place, 6).cast("int")), place.bitwiseAND(F.lit(63)).bitwiseXOR(F.lit(56)).cast("int"))
    claimed = key.isNotNull() & F.coalesce(bit == 1, F.lit(False))
    marked = policies.join(F.broadcast(pages), F.shiftright(slot, 15) == F.col("_page"), "left")
    return marked.where(claimed).select(*policies.columns), marked.where(~claimed).select(*policies.columns)


def spread_by_key(rows: DataFrame, n_rows: int) -> DataFrame:
    """The rows dealt out by policy key, so that no task adds up more than about ``KEYS_PER_TASK`` keys."""
    if n_rows <= KEYS_PER_TASK:
        return rows
    return rows.repartition(max(-(-n_rows // KEYS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism), "IDpol")
