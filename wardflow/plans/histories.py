"""Persisted stay histories that let a stream recompute only the patients affected by a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from wardflow.operators.joins import prefilter_by_keys
from wardflow.operators.readmissions import SPAN_KEY, count_span_gaps
from wardflow.sources.store import MAX_WRITES, Table, append_batch_if_absent

NUM_BUCKETS = 16


class StayHistoryStore:
    """Stay counts per patient and date span, hash-partitioned into buckets by patient ID.

    This is a table because the history of a placeholder patient ID is too large for one streaming state value.
    More ``buckets`` improve partition pruning for small batches; the number is fixed on the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int = NUM_BUCKETS,
        max_writes: int = MAX_WRITES,
    ):
        self.table = Table(spark, path, partition_by=["bucket"])
        self._buckets = self.table.version().marks.get("buckets", buckets)
        self._max_writes = max_writes

    def add(self, span_deltas: DataFrame, batch_id: int) -> DataFrame:
        """Append the ``stays`` deltas and return the ``count_span_gaps`` result for the affected patients.

        A single read yields two versions of each history: after this batch (``is_current``) and before it.
        Replaying the last batch writes nothing and returns the same result.
        """
        metadata_columns = {
            "batch": lit(batch_id).cast("long"),
            "bucket": pmod(xxhash64("patient_id"), lit(self._buckets)),
        }
        new_rows = span_deltas.select(*SPAN_KEY, "stays").withColumns(metadata_columns)
        batch_df = append_batch_if_absent(
            self.table, new_rows, batch_id, self._max_writes, {"buckets": self._buckets}
        )
        bucket_counts = dict(batch_df.groupBy("bucket").count().collect())

        history_df = self.table.read(
            partitions=[{"bucket": bucket} for bucket in bucket_counts]
        )
        snapshots = (
            prefilter_by_keys(
                history_df, batch_df, ["patient_id"], sum(bucket_counts.values())
            )
            .groupBy(*SPAN_KEY)
            .agg(
                F.sum("stays").alias("now"),
                F.sum(when(col("batch") != batch_id, col("stays"))).alias("earlier"),
            )
            .selectExpr(
                *SPAN_KEY, "stack(2, true, now, false, earlier) AS (is_current, stays)"
            )
        )
        return count_span_gaps(snapshots.filter("stays > 0"), by=["is_current"])
