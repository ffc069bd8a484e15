"""NumPy kernels that run inside tasks, on rows that Spark has already grouped."""
