"""Structured Streaming jobs that keep stored tables current as status messages and bills arrive.

Carrier and finance data can arrive weeks late and must still be counted, so there are no watermarks.
Aggregation state is stored on disk in RocksDB, partitioned by key, and each micro-batch writes only
the rows it changed. A stream's checkpoint is stored in its target table's directory, so restarting
a job on the same table resumes where it stopped.
"""
