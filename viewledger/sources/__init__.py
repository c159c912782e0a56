"""Readers and writers for input tables, landed responses, CSV copies and the video store."""
