"""Word vectors from next-word prediction: p(b | a) is the softmax of dot(embedding(a), output_vector(b)) + bias(b)."""

from dataclasses import replace

from pyspark.sql import DataFrame

from wordloom.cluster import materialize
from wordloom.defaults import EMBEDDING_SIZE, VOCAB_SIZE
from wordloom.network.arrays import NO_TOKEN
from wordloom.network.model import NetworkShape
from wordloom.operators import vocabulary
from wordloom.operators.initialization import with_start_embeddings
from wordloom.operators.samples import count_samples, build_bigram_samples
from wordloom.sources.models import build_units_table, with_embeddings
from wordloom.training.local_models import train
from wordloom.training.recipe import POOLED, Recipe
from wordloom.training.run import untrained_network
from wordloom.training.shards import shard_counts

TRAINING_CONFIG = replace(
    POOLED, base_rate=0.1, dropout=0.0, epsilon=1e-3, learn_embeddings=True
)


def train_word_vectors(
    lines_df: DataFrame,
    vocab_size: int = VOCAB_SIZE,
    size: int = EMBEDDING_SIZE,
    recipe: Recipe = TRAINING_CONFIG,
) -> DataFrame:
    """Train on the training split's bigrams and return (word, n, embedding, output_vector, bias) for the most frequent words."""
    lines_df = materialize(lines_df.select("words", "held_out"))
    vocab_df = vocabulary.fit_by_frequency(lines_df, vocab_size)
    num_classes = max(vocab_df.count(), 1)
    bigrams_df = build_bigram_samples(
        lines_df.filter("NOT held_out"), vocab_df, unknown=NO_TOKEN
    ).filter("ctx[0] >= 0 AND label >= 0")
    shards = shard_counts(materialize(count_samples(bigrams_df)), recipe)
    shape = NetworkShape(
        num_classes, size, window=1, units=(num_classes,), attends=False
    )
    initial_network = untrained_network(
        shape, with_start_embeddings(vocab_df, size, seed=recipe.seed), shards, recipe
    )
    network = train(shards, initial_network, recipe)
    output_vectors_df = build_units_table(lines_df.sparkSession, network).selectExpr(
        "unit AS token", "weights AS output_vector", "bias"
    )
    return (
        with_embeddings(vocab_df, network)
        .join(output_vectors_df, "token")
        .drop("token")
    )
