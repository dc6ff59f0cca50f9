"""Structured Streaming upkeep jobs.

Sources are the stored replicated tables read as file streams; progress is
kept in a streaming checkpoint, and stateful results are folded into stored
tables by ``foreachBatch`` with the merge operator, whose per-key maximum
makes replays and restarts harmless.
"""
