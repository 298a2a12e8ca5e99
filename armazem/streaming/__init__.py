"""Structured Streaming jobs.

Each job stores its checkpoint and tables under one root. A ``stream_*`` function processes all available files in
a data folder and stops. Calling it again with the same ``out_dir`` resumes from the checkpoint with any new files.
"""
