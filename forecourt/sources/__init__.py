"""Readers and writers. Locations are URIs on any file system configured in Hadoop."""
