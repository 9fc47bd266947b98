"""Readers: captured tables, CSV exports, message streams and object stores."""
