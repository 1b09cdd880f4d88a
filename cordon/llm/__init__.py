"""Operators for preparing training text: filtering, de-duplication, extraction and packing.

Every operator takes DataFrames and returns DataFrames. Where built-in column functions cannot
express the work, Arrow batches go through small Python functions while Spark partitions,
shuffles and stores the data.
"""
