"""Reading tables, the ride topic and the raw archive."""
