"""Structured Streaming jobs. Each keeps its progress (offsets, state,
sink commits) in a checkpoint, so a restart neither repeats nor loses work."""
