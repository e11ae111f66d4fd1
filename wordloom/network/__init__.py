"""NumPy neural network operations that run on row batches inside Spark tasks."""
