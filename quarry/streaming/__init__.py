"""Structured Streaming jobs over landing folders of delivery files.

Each stream reads delivery files in arrival order, as many as make a large
micro-batch, and handles them in ``foreachBatch``.  Late cutoffs are those of
each delivery.  Handlers are idempotent
per batch id: everything a batch writes goes to its own ``_batch=<id>``
partition, rewritten as a whole, so a batch replayed after a failure gives the
same state.  The stream's checkpoint location keeps the progress for restarts.
"""
