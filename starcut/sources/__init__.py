"""Readers and writers: tables, text, CSV, JSON, JDBC and the keyed member table."""
