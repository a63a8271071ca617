"""Structured Streaming jobs.

Every job runs a streaming query with a checkpoint folder and
``trigger(availableNow=True)``: it processes what is available, then stops.
Run it again - after a crash, a stop or a new drop of files - and it resumes
from its checkpoint, taking each file exactly once. Sinks are either a file
table (exactly once through the sink's commit log) or ``foreachBatch`` writers
that are idempotent per batch id.
"""
