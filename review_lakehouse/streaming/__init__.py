"""Structured Streaming jobs.

Each ``start_*`` function returns the running query. With ``drain``, the query stops once the backlog is
processed; otherwise it runs until stopped. When restarted, it resumes from its checkpoint. A target and
its checkpoint are coupled: never move or share one without the other.
"""
