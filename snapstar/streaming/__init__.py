"""Structured Streaming jobs: incremental cleaning of arriving snapshot
rows, stream loading of the bike star, arrival routing and live status.

Every job keeps its progress in a checkpoint and writes through
``foreachBatch`` with idempotent writes (dynamic partition overwrite, or a
folder per epoch), so a retried micro-batch or a restart neither loses nor
duplicates rows.
"""
