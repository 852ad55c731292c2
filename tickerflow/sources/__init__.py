"""Readers and writers: input tables, landed provider responses, quote downloads, CSV exchange."""
