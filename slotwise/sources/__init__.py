"""Readers and writers for the booking-system tables."""

from slotwise.sources.tables import Tables, load_table, BOOKING_TABLES, EVENT_TABLES

__all__ = ["Tables", "load_table", "BOOKING_TABLES", "EVENT_TABLES"]
