"""Readers for the log exports, the catalogue tables and the script share."""
