"""Models trained on the archive using aggregations and applied as Column expressions."""
