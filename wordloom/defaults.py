"""Default model, training and generation settings."""

VOCAB_SIZE = 3000
EMBEDDING_SIZE = 32
HIDDEN_UNITS = (128, 128)

# Out-of-vocabulary words share the token ID of the first vocabulary entry.
UNKNOWN_TOKEN = 0

WINDOW = 1
ATTENTION_WINDOW = 4

BATCH_SIZE = 16
EPOCHS = 5
BASE_LEARNING_RATE = 0.005
LEARNING_RATE_DECAY = 0.9
DROPOUT = 0.2
SEED = 42
TRAIN_PERCENT = 80
MONITOR_INTERVAL = 10

GENERATED_WORDS = 200
TEMPERATURE = 0.7

# Additive smoothing: added to every bigram count so that unseen bigrams have non-zero probability.
SMOOTHING = 0.01
