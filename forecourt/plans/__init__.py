"""Rerunnable batch jobs that exchange data only through the storage locations they are given."""
