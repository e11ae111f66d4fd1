"""A persisted bigram count model, updated incrementally by week."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.cluster import materialize
from wordloom.functions.times import utc_week
from wordloom.operators.corpus import tokenize
from wordloom.operators.count_model import BIGRAM_KEY, pair_counts
from wordloom.sources.keyed_table import KeyedTable
from wordloom.sources.tables import store

COUNTS_SCHEMA = "context string, next_word string, n bigint"
SCHEMA = f"{COUNTS_SCHEMA}, first_week date, last_week date, weeks int"


class WeeklyBigramCounts:
    """Tracks each bigram's count and the weeks it occurred in, for an append-only corpus.

    Each load is identified by its week and that week's row count, and its counts are saved as a snapshot.
    This allows merging a partial week: when more rows arrive, the week is recounted and the delta is applied.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._table = KeyedTable(spark, path, SCHEMA, key=BIGRAM_KEY)

    def merge_weeks(self, corpus: DataFrame) -> None:
        """Merge each arrival week that has new rows, in chronological order. Text from other weeks is not read."""
        for week_start, row_count in sorted(
            corpus.groupBy(utc_week("arrived_at")).count().collect()
        ):
            self._merge(corpus, week_start, row_count)

    def merge_week(self, corpus: DataFrame, week_start: datetime.date) -> None:
        """Idempotently merge the lines that arrived in one week. ``week_start`` must be a Monday."""
        self._merge(
            corpus, week_start, _filter_by_arrival_week(corpus, week_start).count()
        )

    def read(self) -> DataFrame:
        """Return the current bigram counts."""
        return self._table.read()

    def _merge(
        self, corpus: DataFrame, week_start: datetime.date, row_count: int
    ) -> None:
        prefix = f"{week_start}-rows-"
        prior_row_counts = (
            int(load_id.removeprefix(prefix))
            for load_id in self._table.loads()
            if load_id.startswith(prefix)
        )
        if row_count <= (applied_row_count := max(prior_row_counts, default=0)):
            return
        counts = store(
            pair_counts(tokenize(_filter_by_arrival_week(corpus, week_start))),
            f"{self._path}/weeks/{prefix}{row_count}",
        )
        if applied_row_count:
            applied_counts = self._spark.read.schema(COUNTS_SCHEMA).parquet(
                f"{self._path}/weeks/{prefix}{applied_row_count}"
            )
            joined = counts.join(
                applied_counts.withColumnRenamed("n", "applied_n"), BIGRAM_KEY, "left"
            )
            counts = materialize(
                joined.fillna({"applied_n": 0}).filter("n > applied_n")
            )
        else:
            counts = counts.withColumn("applied_n", F.lit(0))
        self._table.upsert(
            f"{prefix}{row_count}", lambda: self._updated_pairs(counts, week_start)
        )

    def _updated_pairs(self, counts: DataFrame, week_start: datetime.date) -> DataFrame:
        stored_counts = self._table.read_keys(counts).withColumnRenamed("n", "stored_n")
        return counts.join(stored_counts, BIGRAM_KEY, "left").selectExpr(
            *BIGRAM_KEY,
            "coalesce(stored_n, 0) + n - applied_n AS n",
            f"least(first_week, DATE '{week_start}') AS first_week",
            f"greatest(last_week, DATE '{week_start}') AS last_week",
            "coalesce(weeks, 0) + int(applied_n = 0) AS weeks",
        )


def _filter_by_arrival_week(corpus: DataFrame, week_start: datetime.date) -> DataFrame:
    start = datetime.datetime.combine(week_start, datetime.time(), datetime.UTC)
    return corpus.filter(
        (F.col("arrived_at") >= start)
        & (F.col("arrived_at") < start + datetime.timedelta(weeks=1))
    )
