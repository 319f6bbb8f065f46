"""Where messages come from: a Kafka topic, or a stored copy of one in files."""
