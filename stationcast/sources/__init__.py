"""Readers and writers for responses, landed files, tables and dashboard exports."""
