"""matchlens: Spark jobs for head-to-head football match statistics.

Landed match-detail responses are parsed into one typed row per participant,
appended to four aligned section histories (match detail, shoot, pass,
defence), and summarised into result marts that show which statistics
separate wins from draws and losses.  Every job is a DataFrame plan, so the
same definitions run as batch jobs and under Structured Streaming.
"""

__all__ = ["schema"]
