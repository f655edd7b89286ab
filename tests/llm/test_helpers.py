"""Tests for the sampling, batching and record serialization helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.batches import map_groups, map_texts
from skyledger.llm.columns import select_texts
from skyledger.llm.parcels import RecordCodec
from skyledger.llm.samples import sample_by_hash
from tests.compare import row_multiset, listed


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000).toDF("doc_id")
    sample = listed(sample_by_hash(df, 200, 5000))
    assert len(sample) == 200 and sample == listed(
        sample_by_hash(df.repartition(7), 200, 5000)
    )
    assert sample_by_hash(df, 6000, 5000).count() == 5000


def test_map_groups_does_not_split_groups_across_batches(spark):
    def count_rows(batch):
        return pa.record_batch(
            list(np.unique(batch["key"].to_numpy(), return_counts=True)),
            ["key", "rows"],
        )

    df = spark.range(40_000).selectExpr("0 AS home", "IF(id < 25000, 3, id % 7) AS key")
    counts_df = map_groups(df, "home", "key", count_rows, "key BIGINT, rows BIGINT")
    assert row_multiset(counts_df) == row_multiset(df.groupBy("key").count())


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # The text is synthetic and deliberately contains invalid UTF-8.
    malformed_df = spark.range(1).selectExpr(
        "id AS doc_id", "CAST(X'61FF62' AS STRING) AS text"
    )
    assert listed(map_texts(select_texts(malformed_df), zip, "seen STRING")) == [
        (0, "a\ufffdb")
    ]


@pytest.mark.parametrize("count", [0, 5, 5000])
def test_record_codec_round_trip_preserves_order(count):
    codec = RecordCodec(value="i8", flag="u1")
    values = np.arange(count)
    packed = codec.pack(7, values % 2, {"value": values, "flag": values % 3})
    unpacked = codec.unpack(packed.slice(1))
    assert unpacked["value"].tolist() == values[1::2].tolist() and set(
        unpacked["sender"]
    ) <= {7}
    assert unpacked["place"].tolist() == list(range(count // 2))
