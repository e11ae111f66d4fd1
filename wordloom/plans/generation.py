"""Token sampling and text generation jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.cluster import materialize, resolve_output_dir
from wordloom.folders import create_run_dir
from wordloom.functions.formatting import output_text
from wordloom.functions.text import join_lines, split_raw_tokens
from wordloom.network.prediction import SamplingConfig
from wordloom.operators import count_generation, generation, predictions, reports
from wordloom.operators.count_model import pair_counts
from wordloom.plans.inputs import read_tokenized_corpus
from wordloom.sources.models import read_model, write_and_reload_model
from wordloom.sources.tables import read_table

SWEEP_TEMPERATURE_PERCENTS = (30, 70, 100)
NUM_SUGGESTIONS = 5


def generate_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate 200 words per prompt with the saved model and write ``OUT-<Unix seconds>/generated-data``."""
    completions = generation.continue_prompts(
        read_table(spark, data_dir, "prompts"), *read_model(spark, data_dir)
    )
    return _write_run(completions, resolve_output_dir(spark, output_dir))


def generate_with_attention(
    spark: SparkSession,
    data_dir: str,
    units: DataFrame,
    output_dir: str | None = None,
    join_prompt_lines: bool = True,
) -> DataFrame:
    """Like ``generate_text``, but with a model of any window size, given as (layer, unit, bias, weights) rows.

    The model is saved as ``model``. Leading whitespace in a prompt counts as an unknown word.
    """
    output_root = resolve_output_dir(spark, output_dir)
    model = write_and_reload_model(
        read_table(spark, data_dir, "saved_vocab"), units, f"{output_root}/model"
    )
    completions = generation.continue_prompts(
        read_table(spark, data_dir, "prompts"),
        *model,
        split=split_raw_tokens,
        scored=False,
    )
    if join_prompt_lines:
        completions = completions.withColumn("text", join_lines("text"))
    return _write_run(completions, output_root).drop("generated")


def generate_temperature_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate completions for each prompt at three temperatures, using the same random draws."""
    configs = [
        SamplingConfig("power", percent / 100) for percent in SWEEP_TEMPERATURE_PERCENTS
    ]
    completions = generation.continue_prompts(
        read_table(spark, data_dir, "prompts"), *read_model(spark, data_dir), configs
    )
    return completions.select(
        "prompt_id",
        F.lit(list(SWEEP_TEMPERATURE_PERCENTS))[F.col("variant")].alias(
            "temperature_pct"
        ),
        "generated",
        F.size(F.array_distinct("tokens")).alias("distinct_words"),
        "loss",
    )


def generate_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete each prompt with greedy decoding and report where the output starts to loop."""
    return generation.continue_greedily(
        read_table(spark, data_dir, "prompts"), *read_model(spark, data_dir)
    )


def generate_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete each prompt from the corpus's bigram counts, without a network or a vocabulary cap."""
    counts = pair_counts(read_tokenized_corpus(spark, data_dir))
    return count_generation.continue_prompts(
        read_table(spark, data_dir, "prompts"), counts
    )


def next_word_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most likely next words for each prompt."""
    return generation.suggest(
        read_table(spark, data_dir, "prompts"),
        *read_model(spark, data_dir),
        NUM_SUGGESTIONS,
    )


def temperature_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale logged predictions at temperature 0.7 and add the cumulative sums used for sampling."""
    return predictions.apply_temperature(read_table(spark, data_dir, "prediction_log"))


def sample_next_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a token for each logged random draw under both temperature scaling methods."""
    return predictions.sampled_tokens(read_table(spark, data_dir, "prediction_log"))


def generation_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure repetition and out-of-vocabulary tokens in each run's sampled text."""
    sequences, vocab = (
        read_table(spark, data_dir, name) for name in ("sampled_tokens", "saved_vocab")
    )
    return generation.diversity(sequences, vocab)


def generated_text_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the sampled sequences and write ordered part files under ``texts/run-<run_id>/generated-data.txt``."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("sampled_tokens", "saved_vocab", "prompts")
    )
    outputs = materialize(reports.sampled_outputs(*tables))
    reports.write_outputs(outputs, f"{resolve_output_dir(spark, output_dir)}/texts")
    return outputs


def _write_run(completions: DataFrame, output_root: str) -> DataFrame:
    outputs = materialize(
        completions.select(
            "prompt_id", "generated", output_text("text", "generated").alias("output")
        )
    )
    outputs.select("output").write.text(
        f"{create_run_dir(completions.sparkSession, output_root)}/generated-data"
    )
    return outputs
