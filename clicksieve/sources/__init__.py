"""Event sources: archive tables, landing directories, Kafka and replays."""
