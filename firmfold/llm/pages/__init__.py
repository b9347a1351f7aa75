"""Operators for raw web pages: URL filtering and main text extraction."""
