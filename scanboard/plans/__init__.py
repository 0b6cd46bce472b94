"""Named jobs: each reads the stored tables of one folder and returns its result.

Every job takes ``(spark, base_path)`` plus keyword parameters with
documented defaults, so it can run from a scheduler or a notebook alike.
"""
