"""Data quality checks for the feed, the topic, Bronze and the source sensors."""
