"""Structured Streaming jobs that keep the library's reports current.

Every job reads its input as a file stream, keeps its state and progress in
a checkpoint folder and writes through ``foreachBatch`` keyed by the batch
id, so a restarted query neither loses nor repeats a batch.
"""
