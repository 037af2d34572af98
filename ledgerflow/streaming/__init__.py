"""Structured Streaming versions of the fact and the transaction monitors.

Transactions arrive as files in a landing folder and are read as a stream
with their declared schema; accounts and customers are static tables joined
to each micro-batch.  Progress and aggregation state live in a checkpoint
folder, so a stopped query resumes where it left off without counting twice.
"""
