"""Readers for tables, configuration files, landing folders and message streams."""
