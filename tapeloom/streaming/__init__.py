"""Structured Streaming jobs that update tables as new files arrive.

Every `start_...` function returns a running query. By default it processes the available data and stops. When restarted
on the same store, it resumes from its checkpoint. Set a trigger interval on the `StreamStore` to keep it running.
"""
