"""Structured Streaming jobs: orders merged as they land, live KPIs and quality, CSV drop pickup.

Every stream runs with a checkpoint folder, so a restart resumes from the last
committed micro-batch.  Sinks are written per micro-batch id and overwritten
when Spark replays a batch, which makes each stream's result exactly-once.
"""
