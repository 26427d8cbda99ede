"""Test the distributed count exchange against in-memory counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tallymill.llm import count_exchange


@pytest.mark.parametrize(("fan", "shard_bits"), [(64, 0), (4, 2)])
def test_each_sender_receives_global_counts_for_its_hashes(spark, fan, shard_bits):
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**63, 300, np.uint64)
    shared_keys = np.uint64([0, 2**63 - 1])
    hashes = [np.union1d(rng.choice(keys, sender), shared_keys) for sender in range(40)]
    counts = [rng.integers(0, 3, len(sender_hashes)) for sender_hashes in hashes]
    expected = sum(
        (Counter(dict(zip(h.tolist(), n.tolist()))) for h, n in zip(hashes, counts)),
        Counter(),
    )

    sent = [
        count_exchange.to_packets(sender, *data, shard_bits)
        for sender, data in enumerate(zip(hashes, counts))
    ]
    packets = spark.createDataFrame(
        pa.concat_tables(sent).combine_chunks(), count_exchange.PACKET_SCHEMA
    )
    replies = count_exchange.exchange_counts(
        packets, len(sent), shard_bits, fan
    ).toArrow()
    assert pc.sum(replies["n_different"]).as_py() == len(expected)
    for sender, sender_hashes in enumerate(hashes):
        actual = count_exchange.read_totals(
            replies.filter(pc.equal(replies["sender"], sender))
        )
        assert actual.tolist() == [expected[key] for key in sender_hashes.tolist()]
