"""Readers and writers: declared-schema tables, CSV dialects, ingest, upsert, prediction sinks."""
