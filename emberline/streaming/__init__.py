"""Structured Streaming jobs that incrementally update tables as detections and changes arrive.

Detections can arrive several quarters late and must not be dropped, so watermarks cannot be used
to evict state. The jobs instead keep their state in tables partitioned by month, and each
micro-batch reads only the affected days. Tables record their committed batch IDs, which gives
exactly-once semantics across restarts.

Every job takes a stream and a folder for its tables and checkpoint, and returns a
``DataStreamWriter``. The caller sets the trigger and starts the query.
"""
