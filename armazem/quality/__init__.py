"""Data quality rules, profiling, anomaly detection and raw input validation."""
