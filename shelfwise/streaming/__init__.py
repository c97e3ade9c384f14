"""Streaming jobs that keep tables up to date as extract files arrive."""
