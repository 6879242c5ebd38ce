"""Shared utilities for corpus operators: row helpers, executor-side processing, words, tokens and pair search."""
