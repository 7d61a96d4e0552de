"""Data sources: Kafka topics, landing directories, and archives of both."""
