"""earshot: a PySpark engine for loading and analysing music-listening events.

It turns newline-delimited JSON exports into a warehouse of four tables
(quarantine, staging, track dimension and listen facts), loads them again
safely, checks their integrity and answers listening reports, all as Spark
DataFrame jobs that scale with the data.
"""

__version__ = "0.1.0"
