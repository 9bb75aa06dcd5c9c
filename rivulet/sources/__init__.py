"""Readers: stored tables, topics, CSV lines, text lines, JDBC and CDC feeds."""
