"""DataFrame -> DataFrame transforms. Row-level ones work on batch and streaming frames alike."""
