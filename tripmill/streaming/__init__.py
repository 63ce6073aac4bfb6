"""Structured Streaming jobs that update tables incrementally as trip files arrive.

Records can arrive months late and must not be dropped, so there is no watermark. State still stays
small: it holds one row per group, and the months, hours and zones in a year are bounded.

Each job checkpoints its progress to shared storage. When restarted with the same folders, it
resumes without losing or double-counting rows.
"""
