"""Incremental jobs on Structured Streaming: each new input row or document is handled once,
progress lives in a checkpoint, and a restart resumes without losing or repeating work."""
