"""Runnable jobs: each takes a session and a data folder and returns its result DataFrame."""
