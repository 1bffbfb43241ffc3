"""Topics of keyed records, backed by Kafka or by a Parquet directory that emulates it.

Both backends are read with the columns of `RECORD_SCHEMA`. Publishing requires `record_key`,
`record_value` and `record_ts`. A topic can also carry tags: BIGINT columns that identify a record's
origin. Records with the same key go to the same partition, where offsets increase in the sort order
specified by the publisher, which defaults to the tag columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyspark
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    length,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickweave.plans.ordering import BlockOrdering
from tickweave.sources.folders import Folder
from tickweave.sources.sinks import start
from tickweave.sources.tables import (
    RECORD_SCHEMA,
    repartition_for_parsing,
    stream_parquet,
)
from tickweave.sources.versioned import VersionedTable

KAFKA_SCHEME = "kafka://"
KAFKA_CONNECTOR = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"
STREAM_ID_PROPERTY = "sql.streaming.queryId"
CREATE_TIME = 0


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic that supports one publisher at a time.

    Each batch is committed atomically as a new subdirectory, along with each partition's end offset.
    Offsets therefore run from 0 without gaps or duplicates across batches, publishers and restarts.
    """

    path: str
    tags: Sequence[str] = ()
    partitions: int = 1

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records published so far."""
        return spark.read.schema(self._schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest record."""
        return stream_parquet(spark, self.path, self._schema)

    def publish(self, records: DataFrame, order_by: Sequence[str] = ()) -> None:
        """Append a batch of records ordered by the `order_by` columns, which must be non-null."""
        self._append(records, order_by, {})

    def publish_stream(
        self, records: DataFrame, checkpoint: str, follow: bool = False
    ) -> StreamingQuery:
        """Publish a stream with exactly-once semantics."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._append(
                batch_df,
                (),
                {
                    batch_df.sparkSession.sparkContext.getLocalProperty(
                        STREAM_ID_PROPERTY
                    ): batch_id
                },
            )

        Folder(records.sparkSession, self.path).create()
        return start(records.writeStream.foreachBatch(append_batch), checkpoint, follow)

    @property
    def _schema(self) -> str:
        return ", ".join([RECORD_SCHEMA, *(f"{tag} bigint" for tag in self.tags)])

    def _append(
        self, records: DataFrame, order_by: Sequence[str], progress: Mapping[str, int]
    ) -> None:
        """Commit a batch, skipping it if `progress` (query ID to batch ID) shows it was already committed."""
        table = VersionedTable(records.sparkSession, self.path)
        metadata = table.notes() or {
            "ends": self._ends_of_loose_files(records.sparkSession),
            "streams": {},
        }
        if len(metadata["ends"]) != self.partitions:
            raise ValueError(
                f"The topic {self.path} has {len(metadata['ends'])} partitions, not {self.partitions}."
            )
        if any(
            metadata["streams"].get(query_id, -1) >= batch_id
            for query_id, batch_id in progress.items()
        ):
            return
        order_by = _order(self, order_by)
        partitioned_df = records.withColumn(
            "partition_no", pmod(_routing_hash(order_by), lit(self.partitions))
        ).persist()
        try:
            row_counts = dict(partitioned_df.groupBy("partition_no").count().collect())
            numbered_df = BlockOrdering(
                partitioned_df, order_by, ("partition_no",), sum(row_counts.values())
            ).numbered(partitioned_df, "_rank")
            offset = get(lit(metadata["ends"]), "partition_no") + col("_rank")
            end_offsets = [
                end + row_counts.get(partition, 0)
                for partition, end in enumerate(metadata["ends"])
            ]
            table.commit(
                self._envelop(numbered_df, offset),
                "batch",
                {"ends": end_offsets, "streams": metadata["streams"] | progress},
            )
        finally:
            partitioned_df.unpersist()

    def _ends_of_loose_files(self, spark: SparkSession) -> list[int]:
        """Return each partition's initial end offset: 0, unless the directory holds unversioned Parquet files."""
        unversioned_files = Folder(spark, self.path).matching("*.parquet")
        max_offsets = (
            dict(self.read(spark).groupBy("partition_no").max("offset_no").collect())
            if unversioned_files
            else {}
        )
        return [
            max_offsets.get(partition, -1) + 1 for partition in range(self.partitions)
        ]

    def _envelop(self, records: DataFrame, offset: Column) -> DataFrame:
        return records.select(
            offset.alias("offset_no"),
            col("record_key").cast("binary"),
            col("record_value").cast("binary"),
            lit(self.path.rstrip("/").rsplit("/", 1)[-1]).alias("topic"),
            "partition_no",
            "record_ts",
            lit(CREATE_TIME).alias("ts_type"),
            *[col(tag).cast("bigint") for tag in self.tags],
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through Spark's `spark-sql-kafka-0-10` connector.

    Tags and `record_ts` are sent as headers. Records from other producers fall back to the Kafka timestamp.
    """

    servers: str
    name: str
    tags: Sequence[str] = ()
    starting_offsets: str = "earliest"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records that the broker still retains."""
        return self.from_kafka_rows(
            spark.read.format("kafka").options(**self.read_options).load()
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from `starting_offsets`."""
        return repartition_for_parsing(
            self.from_kafka_rows(
                spark.readStream.format("kafka").options(**self.read_options).load()
            )
        )

    def publish(self, records: DataFrame, order_by: Sequence[str] = ()) -> None:
        """Publish a batch with at-least-once semantics, ordered by the `order_by` columns, which must be non-null."""
        kafka_df = self.to_kafka_rows(self.in_sending_order(records, order_by))
        kafka_df.write.format("kafka").options(**self.write_options).mode(
            "append"
        ).save()

    def publish_stream(
        self, records: DataFrame, checkpoint: str, follow: bool = False
    ) -> StreamingQuery:
        """Publish a stream with at-least-once semantics."""
        return start(
            records.writeStream.foreachBatch(
                lambda batch_df, _: self.publish(batch_df)
            ),
            checkpoint,
            follow,
        )

    def in_sending_order(
        self, records: DataFrame, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Repartition by key and sort within partitions, since Kafka preserves order only per producer."""
        order_by = _order(self, order_by)
        return records.repartition(_routing_hash(order_by)).sortWithinPartitions(
            *order_by
        )

    @property
    def read_options(self) -> dict[str, str]:
        """The Kafka source options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "includeHeaders": "true",
        }

    @property
    def write_options(self) -> dict[str, str]:
        """The Kafka sink options."""
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}

    def to_kafka_rows(self, records: DataFrame) -> DataFrame:
        """Convert records to the Kafka sink schema."""
        header_values = {
            "record_ts": unix_micros("record_ts"),
            **{tag: col(tag) for tag in self.tags},
        }
        headers = [
            struct(
                lit(name).alias("key"),
                value.cast("string").cast("binary").alias("value"),
            )
            for name, value in header_values.items()
        ]
        return records.select(
            col("record_key").cast("binary").alias("key"),
            col("record_value").cast("binary").alias("value"),
            array(*headers).alias("headers"),
        )

    def from_kafka_rows(self, kafka_df: DataFrame) -> DataFrame:
        """Convert Kafka source rows to `RECORD_SCHEMA` plus the tag columns."""
        return kafka_df.select(
            col("offset").alias("offset_no"),
            col("key").alias("record_key"),
            col("value").alias("record_value"),
            "topic",
            col("partition").alias("partition_no"),
            coalesce(
                timestamp_micros(_parse_numeric_header("record_ts")), "timestamp"
            ).alias("record_ts"),
            col("timestampType").alias("ts_type"),
            *[_parse_numeric_header(tag).alias(tag) for tag in self.tags],
        )


Topic = FolderTopic | KafkaTopic


def resolve_topic(address: str, tags: Sequence[str] = (), partitions: int = 1) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]/name`, or a `FolderTopic` for any other address.

    `partitions` applies only when publishing to a `FolderTopic`; Kafka manages its own partition counts.
    """
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(address, tags, partitions)
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {KAFKA_SCHEME}host:port/topic, got {address!r}.")
    return KafkaTopic(servers, name, tags)


def get_connector_settings(address: str) -> dict[str, str]:
    """Return the settings required at session startup to access the topic at `address`."""
    return (
        {"spark.jars.packages": KAFKA_CONNECTOR}
        if address.startswith(KAFKA_SCHEME)
        else {}
    )


def _order(topic: Topic, order_by: Sequence[str]) -> Sequence[str]:
    return order_by or topic.tags or ("record_ts",)


def _routing_hash(order_by: Sequence[str]) -> Column:
    """Hash the record key for partitioning, falling back to `order_by` to distribute keyless records."""
    key = col("record_key").cast("binary")
    return when(length(key) > 0, F.hash(key)).otherwise(F.hash(*order_by))


def _parse_numeric_header(name: str) -> Column:
    header = get(F.filter("headers", lambda entry: entry.key == name), 0)
    return header.value.cast("string").try_cast("bigint")
