"""Readers and writers for CSV deliveries, dictionaries, date partitions and published tables."""
