"""Readers for log files and input tables, and the partitioned tables that jobs write."""
