"""Structured Streaming jobs.

Each job processes the available data and returns, or runs continuously if `follow` is set. Rerunning it with the
same store resumes where it left off. Readings are historical and may arrive decades late, so no job uses a
watermark and late data is never dropped.
"""
