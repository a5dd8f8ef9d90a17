"""Streaming jobs that incrementally update tables from requests, votes, changes and files."""
