"""Structured Streaming jobs that incrementally update tables as orders and messages arrive.

Point-of-sale (POS) terminals can upload days late and resend rows after any delay, and neither may
affect the results. These jobs therefore set no watermark: state is keyed by order, message or line,
stored in RocksDB rather than on the heap, and retained indefinitely. Each job resumes from its own
checkpoint.
"""
