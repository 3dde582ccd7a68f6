"""Structured Streaming jobs that incrementally update warehouse tables as new data arrives.

None of them uses a watermark: master data must be eventually correct no matter how late the input arrives. Each
``start_*`` function returns the running query. By default it processes all available data and stops, which suits
scheduled runs; pass an ``interval`` to keep it running.
"""
