"""Structured Streaming jobs that incrementally update tables as new files land in the data directory.

Each call processes the data added since the last run with the same ``output_dir`` in size-limited
micro-batches, then returns the stored result. The feed can correct records months later, so no
watermarks are used and late data is always processed. Each batch writes to directories named after
its batch ID, which makes replays after a restart idempotent.
"""
