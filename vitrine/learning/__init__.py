"""Models trained with joins and aggregations, and stored as tables regardless of size."""
