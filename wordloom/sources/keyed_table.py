"""A Parquet table with exactly-once upserts."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordloom import folders
from wordloom.cluster import materialize
from wordloom.scaling.joins import broadcast_if_small
from wordloom.sources.tables import from_records
from wordloom.sources.versions import VersionStore

BUCKETS_CONF_KEY = "spark.wordloom.table.buckets"
DEFAULT_BUCKETS = 16
# A bucket with this many delta layers is compacted by the next upsert that touches it.
MAX_DELTA_LAYERS = 16


class KeyedTable:
    """A merge-on-read table, hash-bucketed by key. Each load adds a delta layer to the buckets it changes.

    Reads resolve each key to its rows in the latest layer, and key lookups scan only the matching buckets.
    Each manifest lists all applied loads and active layers, so replaying a load after a restart is a no-op.
    The bucket count is read from ``spark.wordloom.table.buckets`` when the table is created.
    ``tracked`` names an integer column whose high-water mark is stored in the manifest.

    Compaction deletes superseded layers written by this instance, so consume read results before the next
    upsert. Layers from earlier runs are left to the storage retention policy; ``superseded`` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        tracked: str | None = None,
    ):
        self.key = list(key)
        self._spark = spark
        self._schema = schema
        self._tracked = tracked
        self._versions = VersionStore(spark, path, schema)
        self._own = folders.ManagedDirectories(spark)
        self._version = max(self._versions.complete(), default=-1)
        if self._version >= 0:
            self._state = self._versions.manifest(self._version)
        else:
            num_buckets = int(spark.conf.get(BUCKETS_CONF_KEY, str(DEFAULT_BUCKETS)))
            self._state = {"loads": [], "layers": [[]] * num_buckets, "highest": None}

    def loads(self) -> list[str]:
        """Return the IDs of the applied loads, in order."""
        return list(self._state["loads"])

    def has_load(self, load_id: str | int) -> bool:
        """Return whether ``load_id`` has already been applied."""
        return str(load_id) in self._state["loads"]

    def next_load(self) -> str:
        """Return an unused load ID. Only safe for idempotent loads."""
        return f"load-{len(self._state['loads'])}"

    def highest(self) -> int | None:
        """Return the high-water mark of the tracked column."""
        return self._state["highest"]

    def history(self) -> DataFrame:
        """Return current rows and replaced rows not yet compacted, with their ``version``. Requires no shuffle."""
        return self._layers_of(range(len(self._state["layers"])))

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._current(self.history())

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match a materialized ``keys_df`` on the key columns it contains.

        Small key sets are broadcast to avoid shuffling the table. Bucket pruning requires the full key.
        """
        join_keys = [name for name in self.key if name in keys_df.columns]
        if not any(self._state["layers"]):
            return self.read()
        stored_df = (
            self._layers_of(self._buckets_of(keys_df))
            if join_keys == self.key
            else self.history()
        )
        return self._current(
            stored_df.join(
                broadcast_if_small(keys_df.select(*join_keys)), join_keys, "left_semi"
            )
        )

    def upsert(self, load_id: str | int, get_updates: Callable[[], DataFrame]) -> None:
        """Insert or replace all rows for the keys in ``get_updates()``, unless ``load_id`` was already applied."""
        if self.has_load(load_id):
            return
        df = get_updates()
        version = self._version + 1
        previous_layers = self._state["layers"]
        to_compact = {
            bucket
            for bucket, layers in enumerate(previous_layers)
            if len(layers) >= MAX_DELTA_LAYERS
        }
        if to_compact:
            df = materialize(df)
            to_compact &= self._buckets_of(df)
            df = self._latest(
                self._layers_of(to_compact).unionByName(
                    df.withColumn("version", F.lit(version))
                )
            )
        written_buckets = self._write(df, version)
        layers = [
            ([] if bucket in to_compact else existing)
            + ([version] if bucket in written_buckets else [])
            for bucket, existing in enumerate(previous_layers)
        ]
        state = {
            "loads": [*self.loads(), str(load_id)],
            "layers": layers,
            "highest": self._highest_with(version),
        }
        self._versions.finish(version, state)
        self._version, self._state = version, state
        for bucket in to_compact:
            for old_version in previous_layers[bucket]:
                self._own.discard(self._folder(old_version, bucket))

    def superseded(self) -> list[str]:
        """List the layer directories left over from compaction. Readers no longer need them."""
        active = {
            f"version={v}/bucket={bucket}"
            for bucket, layers in enumerate(self._state["layers"])
            for v in layers
        }
        paths = folders.glob_paths(
            self._spark, f"{self._versions.path}/version=*/bucket=*"
        )
        return [path for path in paths if "/".join(path.split("/")[-2:]) not in active]

    def _folder(self, version: int, bucket: int) -> str:
        return f"{self._versions.folder(version)}/bucket={bucket}"

    def _bucket(self) -> Column:
        fields = StructType.fromDDL(self._schema)
        key_cols = (F.col(name).cast(fields[name].dataType) for name in self.key)
        return F.pmod(F.xxhash64(*key_cols), F.lit(len(self._state["layers"])))

    def _buckets_of(self, df: DataFrame) -> set[int]:
        return set(df.agg(F.collect_set(self._bucket())).first()[0])

    def _write(self, df: DataFrame, version: int) -> set[int]:
        """Write a version's layers and return the IDs of the buckets written."""
        path = self._versions.folder(version)
        writer = (
            df.withColumn("bucket", self._bucket())
            .hint("rebalance", "bucket")
            .write.partitionBy("bucket")
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            path, mode="overwrite"
        )
        written_buckets = {
            int(name.removeprefix("bucket="))
            for name in folders.list_dir(self._spark, path)
        }
        for bucket in written_buckets:
            self._own.add(self._folder(version, bucket))
        return written_buckets

    def _highest_with(self, version: int) -> int | None:
        if not self._tracked:
            return None
        stored_df = self._spark.read.schema(self._schema).parquet(
            self._versions.folder(version)
        )
        return stored_df.agg(
            F.greatest(F.max(self._tracked), F.lit(self.highest()))
        ).first()[0]

    def _layers_of(self, buckets: Iterable[int]) -> DataFrame:
        schema = f"{self._schema}, version int"
        paths = [
            self._folder(version, bucket)
            for bucket in buckets
            for version in self._state["layers"][bucket]
        ]
        if not paths:
            return from_records(self._spark, [], schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._versions.path)
            .parquet(*paths)
            .drop("bucket")
        )

    def _current(self, df: DataFrame) -> DataFrame:
        needs_merge = any(len(layers) > 1 for layers in self._state["layers"])
        return self._latest(df) if needs_merge else df.drop("version")

    def _latest(self, df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("version"))
        )
        return (
            df.withColumn("age", version_rank).filter("age = 1").drop("age", "version")
        )
