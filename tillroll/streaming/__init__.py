"""Structured Streaming jobs that incrementally update tables as files arrive.

Late data is always accepted, so there are no watermarks. Per-transaction state is kept in the
output table rather than in the state store. Each micro-batch is written under its batch ID, which
makes reprocessing after a crash idempotent.
"""
