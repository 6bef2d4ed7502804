"""Restartable streaming jobs that update results incrementally as new rows arrive."""
