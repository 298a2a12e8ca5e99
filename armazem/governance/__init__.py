"""Data governance: lineage and PII masking."""
