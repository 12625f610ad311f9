"""NumPy kernels that run inside a task on a single bounded block or shard."""
