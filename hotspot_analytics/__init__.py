"""Wi-Fi hotspot connection-log analytics on Spark.

Raw firewall ``srcnat`` syslog lines become validated connection facts,
per-device state and hotspot tables; on top of them sit search, statistics,
summaries, compliance extracts and retention, in batch and as streams.
"""

__version__ = "0.1.0"
