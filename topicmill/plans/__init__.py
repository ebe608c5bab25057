"""Plans of topicmill."""
