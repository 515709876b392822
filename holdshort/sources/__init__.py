"""Readers and codecs for position feeds, the aircraft registry and the airport list."""
