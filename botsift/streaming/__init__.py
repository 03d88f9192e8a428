"""Structured Streaming jobs over collected posts.

Each job reads the post table as a file stream and applies every micro-batch
with ``foreachBatch`` as an idempotent merge into a versioned table (see
``sources.versioned``).  Progress is checkpointed; after a stop, the stream
resumes from its checkpoint, and a micro-batch that runs twice leaves the
same result, so nothing is lost or counted twice.  Results do not depend on
batch boundaries or arrival order because every merge keeps, per post, the
row with the greatest (or least) collection time.
"""
