"""Readers, writers and the shared output folder."""
