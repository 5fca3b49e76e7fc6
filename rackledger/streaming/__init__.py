"""Structured Streaming jobs that incrementally update tables as files arrive.

Late rows are never dropped, so there are no watermarks. The resource streams keep their state on disk in Spark's
state store. The resource and report streams append only the rows changed by each batch. The backup log streams
read and rewrite only the affected date partitions. The one exception is the silent servers table, which is fully
recomputed from one row per server and day.
"""
