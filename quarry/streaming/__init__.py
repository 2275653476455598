"""Structured Streaming over text feeds: sources, stateless and stateful transforms, sinks."""
