"""Removing every long string that occurs twice in a corpus, with suffix arrays. The job is in ``dedup``."""
