"""Aggregate counts of hashed keys across the corpus and return the totals to each sender.

A *sender* partitions its distinct hashes into *shards* by their leading bits, and sends each shard one packet of
hashes and counts. Totals are returned in the same order, so the keys do not need to be shuffled back.

Each task's fan-in is limited to roughly ``fan_in`` senders. Above that, senders are hash-partitioned across
*relays* for tree aggregation. A relay sums its senders' packets for one shard, splits the sums into finer shards
and acts as a sender at the next level. This keeps packet size and task memory independent of corpus size, even
if a hot key appears in every packet.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from tallymill.llm.arrays import compress_integers, find_run_starts, decompress_integers
from tallymill.llm.tables import store
from tallymill.sources.scratch import scratch_lease

HASH_BITS = 63

PACKET_SCHEMA = "sender long, shard long, gaps binary, counts binary"
_REPLY_SCHEMA = "sender long, shard long, totals binary, n_different long"


def get_shard_bits(n_shards: int) -> int:
    """Return the number of leading hash bits needed to address at least ``n_shards`` shards."""
    return (n_shards - 1).bit_length()


def to_packets(
    sender: int, hashes: np.ndarray, counts: np.ndarray, shard_bits: int
) -> pa.Table:
    """Build a sender's ``PACKET_SCHEMA`` rows. ``hashes`` must be distinct, sorted and below ``2 ** HASH_BITS``."""
    shards, offsets = np.divmod(hashes, np.uint64(2 ** (HASH_BITS - shard_bits)))
    shard_starts = find_run_starts(shards)
    shard_slices = [slice(*bounds) for bounds in pairwise([*shard_starts, len(hashes)])]
    deltas = np.diff(hashes, prepend=np.uint64(0))
    deltas[shard_starts] = offsets[shard_starts]
    return pa.table(
        {
            "sender": pa.repeat(sender, len(shard_slices)),
            "shard": shards[shard_starts].view(np.int64),
            "gaps": [
                compress_integers(deltas[shard_slice]) for shard_slice in shard_slices
            ],
            "counts": [
                compress_integers(counts[shard_slice]) for shard_slice in shard_slices
            ],
        }
    )


def exchange_counts(
    packets: DataFrame, n_senders: int, shard_bits: int, fan_in: int
) -> DataFrame:
    """Return a materialised table of the global ``totals`` for each packet, keyed by ``sender`` and ``shard``.

    The ``n_different`` column sums to the number of distinct hashes with a positive total.
    """
    if n_senders <= fan_in:
        return store(
            packets.groupBy("shard").applyInArrow(_build_replies, _REPLY_SCHEMA)
        )

    n_relays = -(-n_senders // fan_in)
    next_bits = shard_bits + get_shard_bits(min(n_relays, fan_in))
    relay_id = pmod(xxhash64("sender"), lit(n_relays))
    with scratch_lease() as release:
        packet_groups = store(packets.withColumn("relay", relay_id)).groupBy(
            "relay", "shard"
        )
        partials = packet_groups.applyInArrow(
            lambda group: _relay_packets(group, shard_bits, next_bits), PACKET_SCHEMA
        )
        totals = exchange_counts(partials, n_relays, next_bits, fan_in)
    reply_groups = totals.withColumn(
        "origin", shiftright("shard", next_bits - shard_bits)
    ).groupBy("sender", "origin")
    replies = store(
        packet_groups.cogroup(reply_groups).applyInArrow(_relay_replies, _REPLY_SCHEMA)
    )
    release()
    return replies


def read_totals(replies: pa.Table) -> np.ndarray:
    """Decode the totals from all replies to one sender, in the order of its hashes."""
    return np.concatenate(
        [
            decompress_integers(blob)
            for blob in replies.sort_by("shard")["totals"].to_pylist()
        ]
    ).view(np.int64)


class _MergedPackets:
    """One shard's packets, aligned on their distinct hashes, which are stored as ``offsets`` within the shard."""

    def __init__(self, packets: pa.Table) -> None:
        offsets = [
            np.cumsum(decompress_integers(blob)) for blob in packets["gaps"].to_pylist()
        ]
        self.packets = packets
        self.ends = np.cumsum([len(packet_offsets) for packet_offsets in offsets])
        self.offsets, self.numbers = np.unique(
            np.concatenate(offsets), return_inverse=True
        )

    def sums(self) -> np.ndarray:
        return np.bincount(
            self.numbers,
            np.concatenate(
                [
                    decompress_integers(blob)
                    for blob in self.packets["counts"].to_pylist()
                ]
            ),
        )

    def replies(self, totals: np.ndarray, n_distinct: int) -> pa.Table:
        return pa.table(
            {
                "sender": self.packets["sender"],
                "shard": self.packets["shard"],
                "totals": [
                    compress_integers(chunk)
                    for chunk in np.split(totals[self.numbers], self.ends[:-1])
                ],
                "n_different": [n_distinct, *[0] * (len(self.packets) - 1)],
            }
        )


def _build_replies(packets: pa.Table) -> pa.Table:
    merged = _MergedPackets(packets)
    totals = merged.sums()
    return merged.replies(totals, np.count_nonzero(totals))


def _relay_packets(packets: pa.Table, shard_bits: int, next_bits: int) -> pa.Table:
    merged = _MergedPackets(packets)
    base_hash = packets["shard"][0].as_py() << (HASH_BITS - shard_bits)
    return to_packets(
        packets["relay"][0].as_py(),
        merged.offsets + np.uint64(base_hash),
        merged.sums(),
        next_bits,
    )


def _relay_replies(packets: pa.Table, replies: pa.Table) -> pa.Table:
    return _MergedPackets(packets).replies(
        read_totals(replies), pc.sum(replies["n_different"]).as_py()
    )
