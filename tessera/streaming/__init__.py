"""Structured Streaming jobs over landed files.

Sources watch a folder and take a bounded number of new files per
micro-batch. Sinks are ``foreachBatch`` writers that replace the folder of
their own batch id, so a batch replayed after a failure overwrites its
earlier, possibly partial, output instead of adding to it; the checkpoint
folder records which batches are committed, so a restarted query resumes
after the last one.
"""
