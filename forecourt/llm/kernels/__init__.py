"""NumPy kernels that a task runs on a single bounded-size block of documents or a single index shard."""
