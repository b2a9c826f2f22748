"""DataFrame operators: cleaning, sampling, features, metrics and diagnostics."""
