"""topicmill: topic clustering of short posts and author profiling on Spark.

Posts are cleaned to content tokens, turned into hashed TF-IDF vectors,
clustered with k-means or bisecting k-means, and summarised as terms per
cluster and clusters per author.  A streaming side filters and archives a
live feed of raw post lines.
"""

__version__ = "0.1.0"
