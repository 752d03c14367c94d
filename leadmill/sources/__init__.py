"""Readers and writers: landed tables, JSON pages, CSV exports, stored tables and JDBC."""
