"""Array kernels that run within a Spark task on a bounded-size batch, block or shard."""
