"""Batch jobs that write to the data lake.

Each job writes its datasets to ``out_dir``. If omitted, the job uses a new directory under
``spark.checkpoint.dir``, making it a trial run that leaves existing data untouched.
"""
