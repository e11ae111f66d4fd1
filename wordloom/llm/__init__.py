"""Training data preparation for large language models: filtering, deduplication, formatting and tokenization.

Nothing else in wordloom imports this package. Row-wise operators return their input with
result columns added, overwriting any input column of the same name.
"""
