"""Streaming of topicmill."""
