"""Streaming jobs that keep tables up to date as files arrive.

None of them sets a watermark, because rows can arrive days late and must still be processed. Each job can be
stopped at any point and restarted without losing or duplicating rows.
"""
