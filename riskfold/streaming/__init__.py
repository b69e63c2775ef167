"""Structured Streaming jobs: current recovery versions, phase evidence and profile nodes from streams."""
