"""Count short, place-tagged posts per place and time window on Spark, publish the counts, and analyse the feed."""

from placetally.sources.topics import FolderTopic, KafkaTopic
from placetally.streaming.lookup import follow_country
from placetally.streaming.publish import publish_counts

__all__ = ["FolderTopic", "KafkaTopic", "follow_country", "publish_counts"]
