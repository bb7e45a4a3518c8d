"""Structured Streaming jobs: telemetry, weather and feed pages processed as they arrive.

Every job keeps its progress (offsets and operator state) in a checkpoint
folder beside its output, so a restarted job resumes where it stopped
without losing or repeating input.  Outputs are either append-only file
sinks (exactly once) or tables whose rows are replaced by key inside
``foreachBatch``, which is idempotent when a micro-batch is replayed.
"""
