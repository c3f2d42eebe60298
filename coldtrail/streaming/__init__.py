"""Structured Streaming jobs over newly landed loads.

Each job processes the data that has arrived since its last checkpoint and then stops, so it can be scheduled
at any frequency. A job's directory holds its checkpoint and tables.
"""
