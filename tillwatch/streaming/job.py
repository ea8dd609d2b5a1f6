"""Base class and shared configuration for streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillwatch.sources.store import Outputs
from tillwatch.sources.tables import SCHEMAS
from tillwatch.sources.workspace import scratch_scope

# Deduplication state can be unbounded, so keep it on disk in RocksDB and upload only each batch's changelog.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass
class StreamJob(ABC):
    """Base class for jobs that read `<landing>/<table name>/` and write their tables and checkpoint to `outputs`.

    Spark retries an interrupted micro-batch. Writes are idempotent: each carries its batch id and is
    skipped if already committed, so a restart neither loses nor duplicates rows.
    """

    landing: str
    outputs: Outputs
    max_files_per_batch: int | None = field(default=None, kw_only=True)

    @property
    def spark(self) -> SparkSession:
        return self.outputs.spark

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame whose new or updated rows make up each micro-batch."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the main output table."""

    def start(self, **trigger_kwargs) -> StreamingQuery:
        """Start or resume the query, passing any keyword arguments to `DataStreamWriter.trigger`."""
        writer = (
            self.source().writeStream.outputMode("update").foreachBatch(self._run_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.outputs.path}/checkpoint")
        if trigger_kwargs:
            writer = writer.trigger(**trigger_kwargs)
        # A query copies the session config at startup, so these defaults only need to be set until then.
        unset_keys = [
            key for key in STATE_STORE_CONF if self.spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                self.spark.conf.set(key, STATE_STORE_CONF[key])
            return writer.start()
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)

    def catch_up(self) -> None:
        """Process all currently available input, then stop."""
        self.start(availableNow=True).awaitTermination()

    def reader(self) -> DataStreamReader:
        """Return a stream reader with recursive file lookup and the optional per-batch file limit."""
        reader = self.spark.readStream.option("recursiveFileLookup", "true")
        return (
            reader.option("maxFilesPerTrigger", self.max_files_per_batch)
            if self.max_files_per_batch
            else reader
        )

    def landed(self, table_name: str) -> DataFrame:
        """Stream an input table's Parquet files from the landing folder, using its declared schema."""
        return (
            self.reader()
            .schema(SCHEMAS[table_name])
            .parquet(f"{self.landing}/{table_name}")
        )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch_df, batch_id)
