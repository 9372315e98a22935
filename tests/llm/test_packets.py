"""Tests that the packet exchange routes tuples to their shards unchanged."""

import numpy as np
import pyarrow as pa

from tests.support import collect_records
from tremorsight.llm import packets
from tremorsight.llm.batches import prepare_workers

TUPLES_SCHEMA = "tuples ARRAY<ARRAY<BIGINT>>"


def test_exchange_routes_tuples_to_shards_in_tag_order(spark, monkeypatch):
    def flatten_shard(tagged_matrices):
        tuples = [
            (tag, *values)
            for tag, matrix in tagged_matrices
            for values in matrix.T.tolist()
        ]
        yield pa.record_batch({"tuples": [tuples]})

    monkeypatch.setattr(packets, "MAX_TASKS", 3)
    prepare_workers(spark)
    matrix = np.random.default_rng(0).choice(
        [0, 1, -1, 300, 2**63 - 1, -(2**63)], (3, 500)
    )
    matrix[2] = np.arange(500)
    parts = [(2, matrix), (2, matrix[:, :0]), (-1, matrix[:, :99])]
    batches = [packets.pack(part, part[2], 7, tag) for tag, part in parts]
    shards = collect_records(
        packets.exchange(
            spark.createDataFrame(pa.table(pa.concat_batches(batches))),
            7,
            flatten_shard,
            TUPLES_SCHEMA,
        )
    )

    assert len(shards) == 7
    for tuples in (np.array(shard["tuples"]) for shard in shards):
        assert len(set(tuples[:, 3] % 7)) == 1 and (np.diff(tuples[:, 0]) >= 0).all()
    expected = [[2, *values] for values in matrix.T.tolist()] + [
        [-1, *values] for values in matrix.T[:99].tolist()
    ]
    assert sorted(row for shard in shards for row in shard["tuples"]) == sorted(
        expected
    )
