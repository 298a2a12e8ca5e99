"""Data lake monitoring: consolidation runs and postal API calls."""
