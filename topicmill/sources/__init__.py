"""Sources of topicmill."""
