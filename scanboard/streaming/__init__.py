"""Structured Streaming jobs over the activity and payment feeds.

Stream state lives in the checkpoint folder; tables a stream maintains
are written as one committed version per micro-batch, named by the batch
id, so a batch replayed after a failure rewrites the same version from
the same predecessor and nothing is applied twice.
"""
