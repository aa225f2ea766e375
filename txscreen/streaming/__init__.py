"""Structured Streaming jobs over the payment topic.

Every job reads records (topic, part_no, msg_offset, publish_ts, value) with
a declared schema, from Kafka in production or from a Parquet folder, and
writes through ``foreachBatch`` sinks keyed by the micro-batch id, so that a
replayed batch adds nothing, with progress in a checkpoint folder.
"""
