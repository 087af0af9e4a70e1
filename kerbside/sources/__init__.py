"""Sources and sinks: tables, JSON messages, topics (Kafka or message logs), CSV feeds and lookups."""
