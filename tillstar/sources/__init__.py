"""Readers and writers: data folders, extract files, stored tables and relational databases."""
