"""Structured Streaming jobs: keep the fleet log, the chain state, the chain
table and the restore scripts current as export files arrive."""
