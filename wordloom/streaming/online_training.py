"""Online training on streaming text in daily increments, evaluating on each day before training on it."""

from collections.abc import Iterator
from dataclasses import replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.cluster import map_batches, materialize, share
from wordloom.functions.times import utc_day
from wordloom.network.model import Network
from wordloom.network.prediction import Predictor
from wordloom.operators.corpus import LINE_KEY, tokenize
from wordloom.operators.samples import count_samples, build_next_word_samples
from wordloom.sources.model_store import ModelStore
from wordloom.sources.tables import from_records
from wordloom.sources.versions import VersionStore
from wordloom.streaming.runner import for_each_batch
from wordloom.training import reduction
from wordloom.training.local_models import LocalModel, Tally, average
from wordloom.training.recipe import FINE_TUNING, Recipe
from wordloom.training.shards import Shards, shard_counts

DAILY_CONFIG = replace(FINE_TUNING, epochs=1, rate_decay=1.0, min_shard_rows=1_000)
COUNTS_SCHEMA = "day string, ctx array<bigint>, label bigint, n bigint"
INCREMENTS_SCHEMA = (
    "day string, pairs bigint, frozen_loss_sum double, online_loss_sum double"
)


class OnlineTrainer:
    """Trains incrementally, storing sample counts per micro-batch and one model version per *increment*.

    An increment is one day's lines that no earlier increment covered. It is recorded with its version, so no
    line is trained on twice after a restart. Lines may arrive out of order. The latest day is provisional: when
    more lines arrive for it or an earlier day, its version is rebuilt from the previous one. Late lines for
    an earlier day form a separate increment, evaluated with the version that preceded that day.
    """

    def __init__(
        self,
        vocab: DataFrame,
        frozen: Network,
        job_dir: str,
        recipe: Recipe = DAILY_CONFIG,
    ):
        self._spark = vocab.sparkSession
        self.store = ModelStore(self._spark, f"{job_dir}/versions")
        self._counts = VersionStore(self._spark, f"{job_dir}/counts", COUNTS_SCHEMA)
        self._vocab = vocab
        self._frozen = frozen
        self._folder = job_dir
        self._recipe = recipe

    def consume(self, corpus: DataFrame) -> None:
        """Process all available corpus lines in the stream, then train on the new data day by day."""
        lines = tokenize(
            corpus.select(
                *LINE_KEY, "line", utc_day("arrived_at").cast("string").alias("day")
            )
        )
        for_each_batch(lines.select("day", "words"), self._folder, self._count)
        self._learn()

    def losses(self) -> DataFrame:
        """Return each day's loss for the frozen network and for the online network trained on earlier days."""
        return (
            from_records(self._spark, self._lessons(), INCREMENTS_SCHEMA)
            .groupBy(F.col("day").cast("date").alias("arrival_day"))
            .agg(
                F.sum("pairs").alias("pairs"),
                *(
                    F.expr(f"sum({loss}_sum) / sum(pairs) AS {loss}")
                    for loss in ("frozen_loss", "online_loss")
                ),
            )
        )

    def _count(self, lines: DataFrame, batch_id: int) -> None:
        if batch_id not in self._counts.complete():
            counts = materialize(
                count_samples(
                    build_next_word_samples(
                        lines, self._vocab, self._frozen.shape.window
                    ),
                    "day",
                )
            )
            self._counts.write(
                batch_id,
                counts,
                {"days": sorted(counts.agg(F.collect_set("day")).first()[0])},
            )

    def _lessons(self) -> list[dict]:
        """Return each increment's metadata. Increment n (zero-based) produced version n + 1 from version n."""
        return [self.store.notes(version) for version in self.store.versions()]

    def _network(self, version: int) -> Network:
        return self.store.restore_network(version) if version else self._frozen

    def _unlearned(self, increments: list[dict]) -> dict[str, list[int]]:
        """Return the batch IDs not covered by ``increments``, grouped by day in ascending order."""
        trained = {
            (increment["day"], batch)
            for increment in increments
            for batch in increment["batches"]
        }
        arrived = {
            (day, batch)
            for batch in self._counts.complete()
            for day in self._counts.manifest(batch)["days"]
        }
        return {
            day: [batch for _, batch in group]
            for day, group in groupby(sorted(arrived - trained), itemgetter(0))
        }

    def _learn(self) -> None:
        increments = self._lessons()
        if not (pending := self._unlearned(increments)):
            return
        days = [increment["day"] for increment in increments]
        if days and min(pending) <= days[-1] == max(days):
            days, pending = days[:-1], self._unlearned(increments[:-1])

        first_batch = F.create_map(
            *(
                F.lit(item)
                for day, batches in pending.items()
                for item in (day, batches[0])
            )
        )
        counts = (
            self._counts.read(
                sorted({batch for batches in pending.values() for batch in batches})
            )
            .filter(F.col("version") >= first_batch[F.col("day")])
            .groupBy("day", "ctx", "label")
            .agg(F.sum("n").alias("n"))
        )
        shards = shard_counts(materialize(counts), self._recipe, per="day")
        network = self._network(len(days))
        for day, batches in pending.items():
            eval_version = next(
                (index for index, trained_day in enumerate(days) if trained_day >= day),
                len(days),
            )
            eval_net = (
                network if eval_version == len(days) else self._network(eval_version)
            )
            days.append(day)
            day_shards = replace(shards, rows=shards.rows.filter(F.col("day") == day))
            network, metrics = self._score_and_train(
                day_shards, eval_net, network, len(days)
            )
            self.store.save_network(
                len(days), network, {"day": day, "batches": batches, **metrics}
            )

    def _score_and_train(
        self, shards: Shards, eval_net: Network, network: Network, version: int
    ) -> tuple[Network, dict]:
        """Evaluate the frozen network and ``eval_net``, and train ``network``, in one pass over an increment."""
        shared_networks = share(self._spark, (self._frozen, eval_net, network))
        recipe = self._recipe

        def process_shard(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            *eval_networks, initial_network = shared_networks.value
            local_model = LocalModel(
                initial_network, recipe, version - 1, TaskContext.get().partitionId()
            )
            predictors = [Predictor(net) for net in eval_networks]
            losses = np.zeros(2)
            for batch in local_model.batches(record_batches):
                contexts = batch.contexts[batch.owners]
                losses -= [
                    predictor.log_prob(contexts, batch.labels) @ batch.counts
                    for predictor in predictors
                ]
                local_model.learn(batch)
            yield from reduction.as_blocks(
                np.concatenate([local_model.result(), losses])
            )

        blocks = map_batches(shards.rows, process_shard, reduction.SCHEMA)
        totals = reduction.sum_blocks(blocks, network.shape.parameters + Tally.SIZE + 2)
        shared_networks.destroy()
        trained, stats = average(network, totals[:-2], shards.count)
        frozen_sum, online_sum = totals[-2:].tolist()
        return trained, {
            "pairs": int(stats.predictions),
            "frozen_loss_sum": frozen_sum,
            "online_loss_sum": online_sum,
        }
