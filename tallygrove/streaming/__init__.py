"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job stores its checkpoint alongside its output and can be stopped and restarted at any time.
Late data is never dropped, so results do not depend on the order or size of the micro-batches.
"""
