"""Structured Streaming jobs: flights or key/value lines arrive as files
and results are kept current in stored tables.

Every query keeps its progress (and, for stateful operators, its state)
in a checkpoint folder, and every sink is idempotent per micro-batch
(keyed upserts or per-batch folders overwritten on replay), so a restart
after a stop neither loses nor repeats data.
"""
