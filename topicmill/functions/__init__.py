"""Functions of topicmill."""
