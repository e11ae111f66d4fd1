"""Save and load models, converting between tables and in-memory networks.

A model directory contains ``saved_vocab`` (word, token, embedding) and ``saved_model`` (layer, unit, bias,
weights), so the scoring and generation jobs can read a training job's output directly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.network.arrays import flatten_lists, to_list_array
from wordloom.network.model import MAX_PARAMETERS, Network, NetworkShape
from wordloom.sources.tables import read_table, store, table_path


def read_model(spark: SparkSession, model_dir: str) -> tuple[DataFrame, Network]:
    """Read the vocabulary and the network. Raises if they are incompatible."""
    vocab = read_table(spark, model_dir, "saved_vocab")
    return vocab, load_network(vocab, read_table(spark, model_dir, "saved_model"))


def write_model(vocab: DataFrame, network: Network, model_dir: str) -> None:
    """Write a network with its (word, token) vocabulary and embeddings, in single precision."""
    network = network.astype(np.float32)
    store(
        with_embeddings(vocab.select("word", "token"), network),
        table_path(model_dir, "saved_vocab"),
    )
    store(
        build_units_table(vocab.sparkSession, network),
        table_path(model_dir, "saved_model"),
    )


def write_and_reload_model(
    vocab: DataFrame, units: DataFrame, model_dir: str
) -> tuple[DataFrame, Network]:
    """Write both model tables and read them back, so results come from exactly the saved model."""
    store(vocab, table_path(model_dir, "saved_vocab"))
    store(units, table_path(model_dir, "saved_model"))
    return read_model(vocab.sparkSession, model_dir)


def get_layer_sizes(units: DataFrame) -> list[tuple[int, int]]:
    """Return (units, inputs) for each layer. Raises if layers are incomplete or their dimensions do not match."""
    layer_stats = units.groupBy("layer").agg(
        F.count("*").alias("units"),
        F.expr("max(size(weights)) AS inputs"),
        F.expr(
            "min(unit) = 0 AND max(unit) = count(*) - 1 AND min(size(weights)) = max(size(weights)) AS complete"
        ),
    )
    sizes = []
    for index, layer in enumerate(sorted(layer_stats.collect())):
        if layer["layer"] != index or not layer["complete"]:
            raise ValueError(f"layer {index} is missing, or lacks units or weights")
        if sizes and layer["inputs"] != sizes[-1][0]:
            raise ValueError(
                f"layer {index} takes {layer['inputs']} inputs but is given {sizes[-1][0]}"
            )
        sizes.append((layer["units"], layer["inputs"]))
    if not sizes:
        raise ValueError("the model has no layers")
    return sizes


def load_embeddings(vocab: DataFrame) -> np.ndarray:
    """Collect a vocabulary's embeddings into a matrix with one row per token."""
    matrix = np.zeros(_get_embedding_shape(vocab), np.float32)
    _fill_embeddings(matrix, vocab)
    return matrix


def load_network(vocab: DataFrame, units: DataFrame) -> Network:
    """Load a model after validating that its layers match its vocabulary and that it fits in memory."""
    vocab_size, embedding_size = _get_embedding_shape(vocab)
    sizes = get_layer_sizes(units)
    window, remainder = divmod(sizes[0][1], embedding_size)
    if remainder:
        raise ValueError(
            f"{sizes[0][1]} inputs are no whole number of embeddings of {embedding_size} values"
        )
    outputs = sizes[-1][0]
    if outputs < vocab_size:
        raise ValueError(
            f"the model has {outputs} outputs for a vocabulary of {vocab_size} tokens"
        )
    return assemble_network(
        NetworkShape(
            outputs, embedding_size, window, tuple(count for count, _ in sizes)
        ),
        vocab,
        units,
    )


def assemble_network(
    shape: NetworkShape, vocab: DataFrame, units: DataFrame
) -> Network:
    """Collect the model tables into a network. Assumes they match ``shape``, which bounds their size."""
    network = Network(shape)
    _fill_embeddings(network.embeddings, vocab)
    rows = units.select("layer", "unit", "bias", "weights").toArrow()
    rows = rows.sort_by([("layer", "ascending"), ("unit", "ascending")])
    for layer in network.layers:
        layer_rows = rows.slice(0, len(layer.bias))
        rows = rows.slice(len(layer.bias))
        layer.bias[:] = layer_rows["bias"].to_numpy()
        layer.weights[:] = flatten_lists(layer_rows["weights"]).reshape(
            layer.weights.shape
        )
    return network


def build_units_table(spark: SparkSession, network: Network) -> DataFrame:
    """Convert a network's layers to (layer, unit, bias, weights) rows, preserving their precision."""
    layer_tables = (
        pa.table(
            {
                "layer": np.full(len(layer.bias), index, np.int32),
                "unit": np.arange(len(layer.bias), dtype=np.int32),
                "bias": layer.bias,
                "weights": to_list_array(layer.weights),
            }
        )
        for index, layer in enumerate(network.layers)
    )
    return spark.createDataFrame(pa.concat_tables(layer_tables))


def with_embeddings(vocab: DataFrame, network: Network) -> DataFrame:
    """Join the network's learned embeddings onto a vocabulary, replacing any existing ones."""
    embeddings = pa.table(
        {
            "token": np.arange(network.shape.tokens),
            "embedding": to_list_array(network.embeddings),
        }
    )
    words = vocab.drop("embedding")
    return words.join(vocab.sparkSession.createDataFrame(embeddings), "token").select(
        *words.columns, "embedding"
    )


def _get_embedding_shape(vocab: DataFrame) -> tuple[int, int]:
    min_token, max_token, min_dim, max_dim = vocab.selectExpr(
        "min(token)", "max(token)", "min(size(embedding))", "max(size(embedding))"
    ).first()
    if min_token is None or min_token < 0 or min_dim != max_dim:
        raise ValueError(
            "the vocabulary needs tokens from 0 upwards and embeddings of one size"
        )
    if (max_token + 1) * max_dim > MAX_PARAMETERS:
        raise ValueError(f"the embeddings exceed the limit of {MAX_PARAMETERS} values")
    return max_token + 1, max_dim


def _fill_embeddings(matrix: np.ndarray, vocab: DataFrame) -> None:
    rows = vocab.select("token", "embedding").toArrow()
    matrix[rows["token"].to_numpy()] = flatten_lists(rows["embedding"]).reshape(
        -1, matrix.shape[1]
    )
