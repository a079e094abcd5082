"""Structured Streaming jobs and the branches and views they are composed of."""
