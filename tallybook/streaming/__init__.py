"""Streaming jobs that update stored tables as new files arrive in a source table's directory.

They accept arbitrarily late data, so they use no watermark. Their state grows with business
volume and is persisted in the stored tables rather than held in executor memory.
"""
