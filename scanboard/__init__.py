"""scanboard: Spark jobs for a digital business-card service.

Turns card scans, button taps, leads and billing events into reports,
entitlements, seat assignments and localised card text, for every account
and company at once.  Every job is a function from DataFrames to
DataFrames, so Catalyst sees one lazy plan per job.
"""

DEFAULT_AS_OF = "2026-02-02 00:00:00"

__all__ = ["DEFAULT_AS_OF"]
