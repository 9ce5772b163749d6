"""Structured Streaming versions of the incremental jobs.

Every sink is replay-safe. Stateful work (dedup of seen keys, running aggregates) lives in
Spark's checkpointed state store; what ``foreachBatch`` writes goes to a folder named after the
micro-batch id and is overwritten on a replay, so a batch re-run after a failure adds nothing
twice. Keyed tables are kept as such per-batch logs and read back with the latest row per key
(merge on read).
"""

__all__ = [
]
