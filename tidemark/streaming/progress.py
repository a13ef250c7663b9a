"""Which messages a log holds, noted outside the stream's checkpoint so that losing it costs nothing.

Every batch is noted before its rows are written and again, with the positions it reached, when they
are complete.  A stream with a new checkpoint is offered all messages again: it passes over those
that earlier streams loaded, and takes back what they left half written.  One stream at a time may
write to a log.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tidemark.sources.catalog import append, clear_partition, register_table

PROGRESS_SCHEMA = StructType([
    StructField("load_batch", StringType()),
    StructField("noted_at", TimestampType()),
    StructField("complete", BooleanType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("next_offset", LongType()),
])


class LoadedPositions:
    """The notes in `table` about the batches of `log`, as one run of a stream uses them."""

    def __init__(self, spark: SparkSession, table: str, path: str, log: str):
        self.table, self.log = table, log
        self.loaded: list[tuple[str, int, int]] | None = None
        register_table(spark, table, path, PROGRESS_SCHEMA, [])

    def begin(self, batch: DataFrame, stream: str, name: str) -> DataFrame:
        """Note that the batch `name` is being written; return its rows that no earlier stream has loaded."""
        spark = batch.sparkSession
        if self.loaded is None:
            self.loaded = self._settle(spark, stream)
        self._note(spark.range(1), name, False)
        if not self.loaded:
            return batch
        # One entry for each partition of the broker.  A join would send all messages of a partition to one task.
        ends = defaultdict(list)
        for topic, partition, offset in self.loaded:
            ends[topic] += [F.lit(partition), F.lit(offset).cast("bigint")]
        by_topic = F.create_map(*[c for topic, offsets in ends.items() for c in (F.lit(topic), F.create_map(*offsets))])
        loaded = by_topic[F.col("topic")][F.col("partition")]
        return batch.where(loaded.isNull() | (F.col("offset") >= loaded))

    def finish(self, batch: DataFrame, name: str) -> None:
        """Note that all rows of the batch `name` are in the log."""
        reached = batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
        # One row for each partition of the broker.  Collected first, since the one task that writes them would otherwise
        # read the whole batch.  A batch without rows is complete too.
        ends = [tuple(row) for row in reached.collect()] or [(None, None, None)]
        self._note(batch.sparkSession.createDataFrame(ends, reached.schema), name, True)

    def _note(self, rows: DataFrame, name: str, complete: bool) -> None:
        known = [F.col(c) if c in rows.columns else F.lit(None).alias(c) for c in ("topic", "partition", "next_offset")]
        append(rows.select(F.lit(name).alias("load_batch"), F.current_timestamp().alias("noted_at"), F.lit(complete).alias("complete"), *known)
               .coalesce(1), self.table)

    def _settle(self, spark: SparkSession, stream: str) -> list[tuple[str, int, int]]:
        """Clear batches that other streams left incomplete; return the positions up to which they loaded."""
        spark.catalog.refreshTable(self.table)
        notes = spark.table(self.table).where(~F.col("load_batch").startswith(stream))
        # A batch that was begun anew after it was complete is incomplete again.
        last = notes.groupBy("load_batch").agg(F.max_by("complete", F.struct("noted_at", "complete")).alias("whole"))
        broken = {row.load_batch for row in last.where("NOT whole").collect()}
        if broken:
            for row in spark.sql(f"SHOW PARTITIONS {self.log}").collect():
                spec = dict(part.split("=", 1) for part in row[0].split("/"))
                if spec["load_batch"] in broken:
                    clear_partition(spark, self.log, spec)
        reached = notes.join(last.where("whole"), "load_batch", "left_semi").dropna(subset=["topic", "partition", "next_offset"])
        return [tuple(row) for row in reached.groupBy("topic", "partition").agg(F.max("next_offset")).collect()]
