"""Live jobs on Structured Streaming.

The comment feed is read as a stream.  Text work (sentiment, phrases,
labels) needs windows, which streaming plans do not allow, so it runs on
each micro-batch inside ``foreachBatch`` and lands in an append-only log
partitioned by batch id; a replayed batch overwrites its own partition.
Downstream streams read that log: one keeps the first message of each
comment id (exact, with per-id state), and the summaries aggregate the
first messages under a one-minute event-time watermark in append mode,
each group emitted once through the query's own checkpoint.
"""
