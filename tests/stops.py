"""Fault injection support for interrupting jobs mid-run."""


class Stopped(Exception):
    """Raised to simulate a job crash."""
