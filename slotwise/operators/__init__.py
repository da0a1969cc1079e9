"""DataFrame operators over the booking tables."""
