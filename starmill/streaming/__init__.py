"""Structured Streaming versions of the warehouse pipelines.

Each function takes a streaming DataFrame and returns a ``DataStreamWriter`` with its checkpoint set. Pass it
to ``runner.run_available_now`` to process the available data, or to ``runner.start`` to keep it running.
"""
