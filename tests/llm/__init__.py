"""Tests for ``tillstar.llm``."""
