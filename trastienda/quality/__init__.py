"""Data quality checks, expectations, profiling, anomaly detection and quality gates."""
