"""Streaming jobs over the ticket topic.

Each job takes ``(spark, input_dir, output_dir)``, processes all available messages, and returns
its output. Checkpoints are also stored in ``output_dir``, so a rerun resumes where the job stopped.
If ``stream.interval`` is set, the job keeps running instead.
"""
