from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from closebell.llm import joins
from closebell.llm.batches import Ragged, slice_batches, split_words
from closebell.llm.expressions import exclusive_scan
from closebell.llm.storage import workspace
from closebell.sources.filesystem import exists
from tests.llm.rows import sort_rows_null_safe


def test_split_words_respects_text_and_slice_boundaries():
    texts = ["ab c", "d", None, "", " e  ab ", "f" * 30, "g"]
    actual = []
    for batch in slice_batches([pa.record_batch({"text": texts})], "text", size=8):
        word_ids, vocabulary = split_words(Ragged.of_bytes(batch["text"]))
        actual += [
            vocabulary.take(row).cast(pa.string()).to_pylist()
            for row in word_ids.rows()
        ]
    assert actual == [(text or "").split() for text in texts]


def test_exclusive_scan_carries_totals_across_blocks(spark):
    arrays = [list(range(length)) for length in (0, 1, 255, 256, 257, 1000)]
    result_df = spark.createDataFrame(
        [(array,) for array in arrays], "values array<int>"
    ).select(exclusive_scan(F.col("values")))
    assert [totals for totals, in result_df.collect()] == [
        list(accumulate(array, initial=0))[:-1] for array in arrays
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_lookup_join_matches_left_join_above_and_below_broadcast_threshold(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    join_key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 3 == 1, F.col("id") % 7
    )
    df = spark.range(0, 6000, 1, 8).withColumn("key", join_key)
    lookup_df = spark.range(5).selectExpr("id as key", "-id as value")
    result_df = joins.lookup_join(df, lookup_df, df.groupBy("key").count())
    assert sort_rows_null_safe(result_df.collect()) == sort_rows_null_safe(
        df.join(lookup_df, "key", "left").collect()
    )


def test_workspace_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with workspace(spark) as store:
        files = store(spark.range(3)).inputFiles()
        assert files and all(
            checkpoint_dir.removeprefix("file:") in file for file in files
        )
    assert not any(exists(spark, file) for file in files)
