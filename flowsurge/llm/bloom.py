"""A size-limited Bloom filter, built with Spark and probed with NumPy."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsurge.llm.batches import Columns, map_batches
from flowsurge.llm.words import mix64

# Slots are 64 bits, so this caps the broadcast at 64 MB. More keys only add false positives.
MAX_SLOTS = 1 << 23
BITS_PER_KEY = 4


class BloomFilter:
    """A broadcast Bloom filter over a single-column DataFrame of longs. Allows false positives."""

    def __init__(self, keys_df: DataFrame) -> None:
        num_slots = min(MAX_SLOTS, 4 << keys_df.count().bit_length())

        def hash_batch(batch: pa.RecordBatch) -> Columns:
            slots, masks = _slots_and_masks(batch[0].to_numpy(), num_slots)
            return {"slot": slots, "bits": masks}

        hashed_df = map_batches(keys_df, hash_batch, "slot long, bits long")
        slot_masks = (
            hashed_df.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        table = np.zeros(num_slots, np.int64)
        table[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        self._table = keys_df.sparkSession.sparkContext.broadcast(table)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership: true if possibly present, false if definitely absent."""
        table = self._table.value
        slots, masks = _slots_and_masks(keys, len(table))
        return table[slots] & masks == masks


def _slots_and_masks(keys: np.ndarray, num_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each key to a slot index and a bitmask within that slot."""
    hashes = mix64(keys.view(np.uint64)).view(np.int64)
    masks = np.zeros_like(hashes)
    for _ in range(BITS_PER_KEY):
        masks |= np.left_shift(1, hashes & 63)
        hashes >>= 6
    return hashes & (num_slots - 1), masks
