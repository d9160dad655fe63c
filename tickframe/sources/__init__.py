"""Readers and writers for payloads, exports, date-partitioned tables, reports and saved models."""
