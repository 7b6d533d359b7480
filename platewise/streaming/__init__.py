"""Incremental jobs built on Structured Streaming.

These jobs accept arbitrarily late data, so watermarks cannot be used to evict state. State is
kept in stored tables instead of a state store, where it can be pruned, inspected and joined with
the same skew handling as batch data.

A job returns after processing all available data and resumes when rerun with the same ``out_dir``.
Set ``every`` to a trigger interval such as "10 minutes" to keep it running until stopped.
"""
