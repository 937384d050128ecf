"""impactlens: before/after release-impact analysis of forum activity on Spark.

Posts and replies of many communities are rolled up by month, aligned to a
calendar of release dates, compared side by side and tested for a difference
(Mann-Whitney U, Pearson chi-square), all as DataFrame plans that handle every
community in one distributed job.
"""

__version__ = "0.1.0"
