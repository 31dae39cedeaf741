from __future__ import annotations

import operator
from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql.functions import col

from tests.tables import settings
from wardflow.llm.arrays import bucket_index, scan
from wardflow.llm.batches import map_slices, prepare_workers


def test_map_slices_limits_batch_size_in_bytes(spark):
    texts_df = spark.range(0, 200, numPartitions=1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    batch_size_col = map_slices(
        col("text"), lambda batch: pa.array([len(batch)] * len(batch)), "long", 1 << 30
    )
    batch_sizes = [row[0] for row in texts_df.select(batch_size_col).collect()]
    assert len(batch_sizes) == 200 and max(batch_sizes) <= 41


def test_prepare_workers_preserves_configured_batch_size(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with settings(spark, {config_key: "123456"}):
        prepare_workers()
        assert spark.conf.get(config_key) == "123456"


def test_scan_computes_running_totals_for_any_array_length(spark):
    arrays_df = spark.range(40).selectExpr(
        "slice(sequence(1, 40), 1, int(id)) AS values"
    )
    for values, totals in arrays_df.select(
        "values", scan(col("values"), operator.add)
    ).collect():
        assert totals == list(accumulate(values))


def test_bucket_index_matches_bisect_right(spark):
    for bounds in ([], [3], [1, 4, 4, 8], list(range(7))):
        rows = (
            spark.range(10)
            .select("id", bucket_index(bounds, col("id"), "long"))
            .collect()
        )
        assert all(bucket == bisect_right(bounds, value) for value, bucket in rows)
