"""Streaming and incremental maintenance of the claims, payment and sales reports.

Running aggregates are kept by Structured Streaming state (restored from the
query's checkpoint after a restart).  Each micro-batch's changed groups are
appended to a changelog table tagged with the batch id; readers take the
latest row per key.  A replayed batch writes the same rows under the same
batch id again, so a restart between the write and the checkpoint commit
changes nothing: the sink is idempotent without deleting anything.
"""
