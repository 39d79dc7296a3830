"""Streaming versions of the loads and the monthly mart, reading Parquet files as they arrive in ``input_dir``.

Each job processes all available files and then returns its table. When restarted with the same
``output_dir``, it resumes with the unprocessed files. Late data is never dropped, and results
are independent of arrival order, micro-batch boundaries and restarts.
"""
