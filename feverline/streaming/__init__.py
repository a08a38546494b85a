"""Restartable streaming queries that incrementally update stored tables as files arrive.

Revisions and refetches can arrive years late and must not be dropped, so no stream uses a watermark. Per-key state that
is bounded by calendar time is kept in Spark's state store; state that grows with the input is kept in Parquet tables.
Each micro-batch reads and writes only the affected seasons or extracts, and replaying it after a restart is
idempotent.
"""
