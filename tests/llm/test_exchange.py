import numpy as np
import pyarrow as pa
import pytest

from ringlake.llm.exchange import (
    SHUFFLE_BLOCK_SCHEMA,
    BucketSpec,
    Exchange,
    make_records,
)
from ringlake.llm.tasks import map_batches

_RECORD_DTYPE = np.dtype([("number", "<i8"), ("parity", "u1")])


@pytest.mark.parametrize(
    ("count", "strides"),
    [(1, [1]), (4, [1]), (5, [2, 1]), (16, [4, 1]), (37, [12, 3, 1])],
)
def test_initial_shuffle_stages_use_full_fan_out(count, strides):
    assert BucketSpec(count, 100, fan_out=4).strides() == strides


def test_multi_stage_shuffle_routes_each_record_to_its_bucket_exactly_once(spark):
    exchange = Exchange(
        _RECORD_DTYPE,
        BucketSpec(37, 100, fan_out=4),
        lambda records: records["number"] % 37,
    )

    def build_shuffle_blocks(batches):
        id_arrays = (batch["id"].to_numpy() for batch in batches)
        return exchange.send_all(
            make_records(_RECORD_DTYPE, number=ids, parity=ids % 2) for ids in id_arrays
        )

    shuffle_blocks = exchange.route(
        map_batches(spark.range(3000), build_shuffle_blocks, SHUFFLE_BLOCK_SCHEMA)
    ).toArrow()
    for bucket in range(37):
        received = exchange.receive(
            shuffle_blocks.filter(
                pa.array(shuffle_blocks["bucket"].to_numpy() == bucket)
            )
        )
        assert sorted(received.tolist()) == [
            (number, number % 2) for number in range(bucket, 3000, 37)
        ]
