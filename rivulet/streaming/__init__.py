"""Structured Streaming: replay, runners, keyed sinks and stateful operators."""
