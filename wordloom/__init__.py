"""Next-word language modelling on Spark: text preparation, training, evaluation and generation."""

__version__ = "0.1.0"
