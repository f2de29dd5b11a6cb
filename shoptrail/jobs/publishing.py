"""Publish events to the topic."""

from pyspark.sql import DataFrame

from shoptrail.operators.messages import json_encode
from shoptrail.sources.csv_exports import raw_events
from shoptrail.sources.topics import Topic


def publish_events(events: DataFrame, topic: Topic) -> None:
    """Publish each event as a JSON message, blocking until all are delivered."""
    topic.publish(json_encode(events))


def publish_exports(lines: DataFrame, topic: Topic) -> None:
    """Publish every raw row of the CSV exports, leaving cleaning and filtering to consumers."""
    publish_events(raw_events(lines), topic)
