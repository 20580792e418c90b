"""Structured Streaming jobs: feed publishing, topic ingest, live bars and restatement.

Sources are streaming DataFrames (a message-log source or a folder of landed files);
sinks write through ``foreachBatch`` with the micro-batch id as a partition value,
so a batch replayed after a failure replaces its own output instead of adding to it.
"""
