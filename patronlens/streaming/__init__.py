"""Structured Streaming jobs that incrementally update stored results and recover after restarts.

Results do not depend on arrival order, so there is no watermark: late rows are never dropped and state never expires.
For large streams, configure Spark's RocksDB state store, as :func:`patronlens.session.build_session` does.
"""
