"""A next-word network over hundreds of thousands of words, with a two-level hierarchical softmax (Goodman, 2001).

The head predicts a group from the previous word's embedding. Each common word has its own group,
as does the out-of-vocabulary (OOV) class; rare words are grouped by frequency. A second softmax
predicts the word within a rare-word group. Both are exact, so the class probabilities sum to 1,
but each sample requires only about 2,000 outputs instead of 200,000.

The head and the embeddings are trained by averaging shard models. The groups are then independent
of each other, and each is trained in a separate task.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.cluster import (
    materialize,
    share,
    repartition_for_compute,
    repartition_for_grouping,
)
from wordloom.network.arrays import flatten_lists, to_list_array, to_padded_matrix
from wordloom.network.model import Network, NetworkShape, log_softmax
from wordloom.network.prediction import Predictor
from wordloom.operators import vocabulary
from wordloom.operators.initialization import with_start_embeddings
from wordloom.operators.samples import count_samples, build_bigram_samples
from wordloom.sources.models import build_units_table, with_embeddings
from wordloom.sources.tables import store
from wordloom.training import word_vectors
from wordloom.training.local_models import LocalModel, train
from wordloom.training.run import untrained_network
from wordloom.training.shards import shard_counts

MAX_VOCAB_SIZE = 200_000
EMBEDDING_SIZE = 64
NUM_COMMON_WORDS = 1024
WORDS_PER_GROUP = 256

HEAD_CONFIG = replace(word_vectors.TRAINING_CONFIG, epochs=3, batch_size=128)
GROUP_CONFIG = replace(HEAD_CONFIG, epochs=1, base_rate=0.02, learn_embeddings=False)
MEMBERS_SCHEMA = "token bigint, bias float, weights array<float>"


@dataclass(frozen=True)
class TokenGrouping:
    """Maps tokens to softmax groups. Tokens are ordered by descending frequency; token ``words`` is the OOV token.

    Group 0 is the OOV class, groups 1 to ``common`` are the common words, and the rest hold up to ``size`` words each.
    """

    words: int
    common: int = NUM_COMMON_WORDS
    size: int = WORDS_PER_GROUP

    @property
    def groups(self) -> int:
        """Number of groups in the head's output layer."""
        return (
            1
            + min(self.words, self.common)
            + len(range(self.common, self.words, self.size))
        )

    def group_of(self, token_col: str) -> Column:
        """Return the group ID for each token in ``token_col``."""
        rare_group_expr = (
            f"{self.common + 1} + ({token_col} - {self.common}) div {self.size}"
        )
        return F.expr(
            f"if({token_col} = {self.words}, 0, if({token_col} < {self.common}, {token_col} + 1, {rare_group_expr}))"
        )

    def members(self, group_id: int) -> slice:
        """Return the slice of token IDs in a rare-word group."""
        first_token = self.common + (group_id - self.common - 1) * self.size
        return slice(first_token, min(first_token + self.size, self.words))


@dataclass(frozen=True)
class HierarchicalSoftmaxModel:
    """The (word, token, n) vocabulary, the head network, and the rare-word output parameters (``MEMBERS_SCHEMA``)."""

    vocab: DataFrame
    grouping: TokenGrouping
    head: Network
    members: DataFrame

    def write(self, output_dir: str) -> None:
        """Write the model as three tables. The vocabulary maps each token to its group, an output unit of the head."""
        spark = self.vocab.sparkSession
        oov_df = spark.range(
            self.grouping.words, self.grouping.words + 1, numPartitions=1
        ).toDF("token")
        classes_df = self.vocab.unionByName(oov_df, allowMissingColumns=True)
        token_groups_df = classes_df.withColumn(
            "group", self.grouping.group_of("token")
        )
        store(with_embeddings(token_groups_df, self.head), f"{output_dir}/vocabulary")
        store(build_units_table(spark, self.head), f"{output_dir}/head")
        store(self.members, f"{output_dir}/members")

    def with_probabilities(self, lines_df: DataFrame) -> DataFrame:
        """Return one row per bigram, with whether its second word is ``known`` and the ``prob`` of that word's class."""
        grouping = self.grouping
        # Safe to collect: the vocabulary is capped, and this is no larger than the embeddings, whose size is checked.
        members_table = self.members.toArrow().sort_by("token")
        weights = flatten_lists(members_table["weights"]).reshape(
            -1, self.head.shape.embedding_size
        )
        broadcast_model = share(
            lines_df.sparkSession,
            (self.head, weights, members_table["bias"].to_numpy()),
        )

        @F.arrow_udf("double")
        def predict_probability(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            head, weights, bias = broadcast_model.value
            predictor = Predictor(head)
            for ctx, group, label in batches:
                contexts = to_padded_matrix(ctx, 1)
                groups = group.to_numpy()
                labels = label.to_numpy()
                log_prob = predictor.log_prob(contexts, groups)
                for rare_group in np.unique(groups[groups > grouping.common]).tolist():
                    row_indices = np.flatnonzero(groups == rare_group)
                    token_slice = grouping.members(rare_group)
                    weight_slice = slice(
                        token_slice.start - grouping.common,
                        token_slice.stop - grouping.common,
                    )
                    logits = (
                        head.features(contexts[row_indices]).astype(np.float64)
                        @ weights[weight_slice].T
                        + bias[weight_slice]
                    )
                    log_prob[row_indices] += log_softmax(logits)[
                        np.arange(len(row_indices)),
                        labels[row_indices] - token_slice.start,
                    ]
                yield pa.array(np.exp(log_prob))

        return build_bigram_samples(
            lines_df, self.vocab, unknown=grouping.words
        ).withColumns(
            {
                "known": F.col("label") < grouping.words,
                "prob": predict_probability("ctx", grouping.group_of("label"), "label"),
            }
        )


def fit(
    lines_df: DataFrame,
    max_words: int = MAX_VOCAB_SIZE,
    common_words: int = NUM_COMMON_WORDS,
    group_words: int = WORDS_PER_GROUP,
) -> HierarchicalSoftmaxModel:
    """Train a hierarchical softmax model on all input lines, which must already be tokenized and persisted."""
    vocab_df = vocabulary.fit_by_frequency(lines_df, max_words)
    vocab_size, num_repeated_words = vocab_df.selectExpr(
        "count(*)", "count_if(n > 1)"
    ).first()
    grouping = TokenGrouping(vocab_size, common_words, group_words)
    bigram_counts_df = materialize(
        count_samples(build_bigram_samples(lines_df, vocab_df, unknown=vocab_size))
    )

    # The rate of singleton words in the training text estimates the rate of unseen words in new text (Good-Turing).
    # Bigrams containing a singleton are therefore added a second time, with that word replaced by the OOV token.
    oov_counts_df = bigram_counts_df.filter(
        f"greatest(ctx[0], label) BETWEEN {num_repeated_words} AND {vocab_size - 1}"
    ).selectExpr(
        f"array(if(ctx[0] < {num_repeated_words}, ctx[0], {vocab_size}))",
        f"if(label < {num_repeated_words}, label, {vocab_size})",
        "n",
    )
    grouped_counts = bigram_counts_df.union(oov_counts_df).groupBy(
        "ctx", grouping.group_of("label").alias("label")
    )
    shards = shard_counts(
        materialize(grouped_counts.agg(F.sum("n").alias("n"))), HEAD_CONFIG
    )
    shape = NetworkShape(
        vocab_size + 1,
        EMBEDDING_SIZE,
        window=1,
        units=(grouping.groups,),
        attends=False,
    )
    initial_network = untrained_network(
        shape,
        with_start_embeddings(
            repartition_for_compute(vocab_df, "token"), EMBEDDING_SIZE
        ),
        shards,
        HEAD_CONFIG,
    )
    head = train(shards, initial_network, HEAD_CONFIG)
    return HierarchicalSoftmaxModel(
        vocab_df, grouping, head, _fit_groups(bigram_counts_df, grouping, head)
    )


def _fit_groups(
    bigram_counts_df: DataFrame, grouping: TokenGrouping, head: Network
) -> DataFrame:
    """Train each rare-word group's softmax on its own bigrams, with the head's embeddings frozen.

    A group has at most one row per vocabulary word, regardless of corpus size.
    """
    spark = bigram_counts_df.sparkSession
    broadcast_embeddings = share(spark, head.embeddings)

    def fit_group(key: tuple, table: pa.Table) -> pa.Table:
        group_id = key[0].as_py()
        tokens = np.arange(grouping.words)[grouping.members(group_id)]
        table = table.drop_null().sort_by(
            [("order", "ascending"), ("context", "ascending")]
        )
        # The group's network has its own small embedding table, with one row per context in the group.
        network = Network(
            NetworkShape(
                max(len(table), 1),
                EMBEDDING_SIZE,
                window=1,
                units=(len(tokens),),
                attends=False,
            )
        )
        network.embeddings[: len(table)] = broadcast_embeddings.value[
            table["context"].to_numpy()
        ]
        label_counts = np.bincount(
            flatten_lists(table["labels"]), flatten_lists(table["counts"]), len(tokens)
        )
        network.layers[0].bias[:] = np.log(label_counts + 1)
        local_model = LocalModel(network, GROUP_CONFIG, epoch=0, shard=group_id)
        for batch in local_model.batches(
            table.append_column(
                "ctx", to_list_array(np.arange(len(table))[:, None])
            ).to_batches()
        ):
            local_model.learn(batch)
        layer = local_model.network.layers[0]
        return pa.table(
            {
                "token": tokens,
                "bias": layer.bias,
                "weights": to_list_array(layer.weights),
            }
        )

    contexts_df = (
        bigram_counts_df.select(
            grouping.group_of("label").alias("group"),
            F.expr("ctx[0] AS context"),
            "label",
            "n",
        )
        .filter(F.col("group") > grouping.common)
        .withColumn("label", (F.col("label") - grouping.common) % grouping.size)
        .groupBy("group", "context")
        .agg(F.sort_array(F.collect_list(F.struct("label", "n"))).alias("seen"))
        .selectExpr(
            "group",
            "context",
            "seen.label AS labels",
            "seen.n AS counts",
            "xxhash64(context) AS order",
        )
    )
    # Add a placeholder row per group: one whose words only occur at line starts has no bigrams but still needs weights.
    rare_groups_df = spark.range(grouping.common + 1, grouping.groups).toDF("group")
    training_df = repartition_for_grouping(
        contexts_df.unionByName(rare_groups_df, allowMissingColumns=True), "group"
    )
    members_df = materialize(
        training_df.groupBy("group").applyInArrow(fit_group, MEMBERS_SCHEMA)
    )
    broadcast_embeddings.destroy()
    return members_df
