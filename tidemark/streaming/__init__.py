"""Structured Streaming forms of the bar and close builders."""
