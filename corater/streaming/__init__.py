"""Streaming jobs that incrementally update stored tables from file sources.

Late data is never dropped, so no job sets a watermark. Functions that take `(spark, data_dir)`
replay the service's tables in that folder through a job and return its final table.
"""
