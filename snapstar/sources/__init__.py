"""Readers and writers: input tables, raw payloads, staging CSV, JDBC export
and the versioned warehouse folders."""
