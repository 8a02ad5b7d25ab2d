"""Column expressions for wall-clock timestamps, calendar features, strict JSON parsing and error metrics."""
