"""Readers for the landed tables and for topic rows (Kafka or a file stand-in)."""
