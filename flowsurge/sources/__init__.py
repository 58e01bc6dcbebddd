"""Readers and writers for the tables and files shared between jobs."""
