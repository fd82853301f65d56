"""Assign rows to shards with Maglev consistent hashing.

Each shard has its own preference list over the slots of a prime-sized lookup table, and shards
claim their next free slot in round-robin order (Eisenbud et al., "Maglev: a fast and reliable
software network load balancer", NSDI 2016). Slot counts differ by at most one across shards, and
adding or removing a shard remaps few slots between the others. Assigning a row takes one hash and
one lookup, both in the JVM.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.storage import write_table

TABLE_SIZE = 65_537
# Caps the broadcast size while allowing about 100 slots per shard for 10,000 shards.
MAX_TABLE_SIZE = 1_048_573


def iter_slot_preferences(shard: int, table_size: int) -> Iterator[int]:
    """Iterate over a shard's slots in preference order. With a prime size, any step visits all."""
    digest = int.from_bytes(hashlib.sha256(str(shard).encode()).digest())
    offset = digest % table_size
    step = digest // table_size % (table_size - 1) + 1
    return ((offset + i * step) % table_size for i in range(table_size))


def build_maglev_table(
    shards: Iterable[int], table_size: int = TABLE_SIZE
) -> list[int]:
    """Return the shard assigned to each slot. The order of ``shards`` does not matter."""
    shards = sorted(set(shards))
    if not 1 < table_size <= MAX_TABLE_SIZE or any(
        table_size % n == 0 for n in range(2, math.isqrt(table_size) + 1)
    ):
        raise ValueError(f"The table size must be a prime up to {MAX_TABLE_SIZE}")
    if not 0 < len(shards) <= table_size:
        raise ValueError(
            f"A table of {table_size} slots takes 1 to {table_size} shards"
        )
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle(
        [(shard, iter_slot_preferences(shard, table_size)) for shard in shards]
    )
    for shard, preferences in islice(round_robin, table_size):
        slot_to_shard[
            next(slot for slot in preferences if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(table_size)]


def build_lookup_df(
    spark: SparkSession, shards: Iterable[int], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Return the lookup table as ``(slot, shard)`` rows, built from one literal in the plan."""
    shards_csv = F.lit(",".join(map(str, build_maglev_table(shards, table_size))))
    slots = F.posexplode(F.split(shards_csv, ",").cast("array<int>"))
    return spark.range(0, 1, 1, 1).select(slots.alias("slot", "shard"))


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle.

    Assignment depends only on the key cast to a string, so equal keys (including nulls) share a
    shard and widening the key's type does not reassign rows. No rows are dropped.
    """
    lookup_df = build_lookup_df(df.sparkSession, shards, table_size)
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(table_size)).cast("int")
    slotted_df = df.withColumn("slot", slot).drop("shard")
    return slotted_df.join(
        F.broadcast(lookup_df), slotted_df["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def write_shards(
    df: DataFrame,
    folder: str,
    shards: Iterable[int],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write ``df`` as Parquet to ``shards/shard=<n>`` in ``folder`` and return the stored table.

    An oversized shard, such as one with a hot key, is split across several write tasks.
    """
    sharded_df = assign_shards(df, shards, key, table_size).hint("rebalance", "shard")
    return write_table(sharded_df, folder, "shards", "shard")
