"""Incremental table updates with Structured Streaming.

Each function takes a streaming DataFrame and returns a `DataStreamWriter` with its checkpoint location set;
the caller sets the trigger and starts the query. Commits are tagged with the micro-batch ID, so replaying
a batch after a restart is idempotent. No watermarks are used, so late-arriving rows are never dropped.
"""
