"""Column expressions shared by the metrics: period labels and lookback predicates."""
