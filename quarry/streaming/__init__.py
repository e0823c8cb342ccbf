"""Reports kept current while their input tables arrive as streams of Parquet files.

Each job reads a folder of files with Structured Streaming, keeps its progress
(and any aggregation state) in a checkpoint under a state folder the caller
chooses, and can be stopped and started again: a file is never counted twice.
"""
