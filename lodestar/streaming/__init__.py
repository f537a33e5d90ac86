"""Incremental versions of the jobs on Structured Streaming (``jobs``), the
batch-numbered change logs their sinks write (``changelog``) and the keyed
latest-row table shared with the batch upsert job (``upsert``)."""
