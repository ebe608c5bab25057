"""Operators of topicmill."""
