"""Structured Streaming forms of the jobs.

Every stream job takes its input as a streaming DataFrame (a Kafka topic, a
landing folder, or a table folder streamed file by file), a checkpoint location
and an output location, so a restart resumes from the checkpoint and each input
record reaches the output once.  Bounded runs use ``trigger(availableNow=True)``.
"""
