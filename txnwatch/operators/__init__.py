"""DataFrame operators: per-account sequences, the detector, de-duplication and estimates."""
