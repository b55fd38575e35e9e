"""Readers, decoders and writers for landed pages, stored feeds and load state."""
