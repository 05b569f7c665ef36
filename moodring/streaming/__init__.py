"""Structured Streaming ingest: landed rows and payloads stored batch by batch.

Streams keep no operator state.  Each micro-batch is written as a partition
named by its batch id, so a micro-batch replayed after a
failure replaces itself instead of doubling rows, and the checkpoint lets a
stopped stream resume where it left off.  Results that depend on precedence
or on a whole day are computed from the stored rows, so arrival order and
batching never change them.
"""
