"""The same checks over Structured Streaming sources, with checkpointed progress."""
