"""restorekit: fleet-wide backup-log analytics and restore planning on Spark.

From the collected maintenance log of many database servers the library
works out each database's restore chain (newest full backup, newest later
differential, every later backup), turns the chains into ordered restore
scripts, keeps them current from a stream, audits doubtful chains, resolves
where each backup job writes its script, and lists scripts past retention.
Everything is expressed as DataFrame operations; nothing here runs a restore
or deletes a file.
"""

__version__ = "0.1.0"
