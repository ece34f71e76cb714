"""Structured Streaming versions of the feed jobs. Each stream writes its
results through ``foreachBatch`` into versioned state folders keyed by batch
id, so a replayed batch after a restart is recognised and skipped."""
