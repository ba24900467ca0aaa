"""Resumable consumption of partitioned message logs, with offsets stored in ordinary tables."""
