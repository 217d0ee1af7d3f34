"""Readers: landed CSV deliveries, feed responses and stored tables."""
