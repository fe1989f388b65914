"""Writing the fact table, the rejects, the mart, the raw archive and the ride topic."""
