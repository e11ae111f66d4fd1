"""Run streaming queries. Each run processes all available input and then stops, like a scheduled job."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wordloom.cluster import materialize, task_count

# State grows with the input, so keep it on disk in RocksDB unless the session configures another provider.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
AQE_CONF_KEY = "spark.sql.adaptive.enabled"


def append_to_table(stream: DataFrame, job_dir: str, table_name: str) -> DataFrame:
    """Append a stream to a Parquet table exactly once, and return the table."""
    path = f"{job_dir}/{table_name}"
    _run_query(
        stream.sparkSession,
        stream.writeStream.format("parquet").option("path", path),
        job_dir,
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def for_each_batch(
    stream: DataFrame, job_dir: str, handler: Callable[[DataFrame, int], None]
) -> None:
    """Call ``handler`` with each micro-batch's new or updated rows and its ID, which is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Consume the full batch exactly once so the stream's state is committed, even if ``handler`` skips it.
        handler(materialize(batch_df), batch_id)

    _run_query(
        stream.sparkSession,
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        job_dir,
    )


def adaptive_execution(
    stream: DataFrame, batch_df: DataFrame
) -> AbstractContextManager[None]:
    """Temporarily enable AQE for a materialized micro-batch if the session that defined the stream has it enabled.

    Stateful streams also disable AQE for their micro-batches, which makes Spark ignore rebalance hints.
    """
    return _temporary_conf(
        batch_df.sparkSession,
        {AQE_CONF_KEY: stream.sparkSession.conf.get(AQE_CONF_KEY)},
    )


def _run_query(spark: SparkSession, writer: DataStreamWriter, job_dir: str) -> None:
    settings = {
        name: spark.conf.get(name, value) for name, value in STATE_STORE_CONF.items()
    }
    # Streaming queries never coalesce small shuffle partitions, and each partition has its own state store.
    settings["spark.sql.shuffle.partitions"] = str(task_count(spark))
    with _temporary_conf(spark, settings):
        query = (
            writer.option("checkpointLocation", f"{job_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, e.g. while a streaming query starts and copies them."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
