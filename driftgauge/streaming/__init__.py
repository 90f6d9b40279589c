"""Streaming queries that incrementally update result tables as sensor lines arrive.

Logger data arrives weeks late and no line may be dropped, so these streams use no watermarks. They are also stateless:
each micro-batch is aggregated independently and appended to a persisted `AggregateTable`.
"""
