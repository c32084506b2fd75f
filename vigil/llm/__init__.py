"""Operators that turn a raw text corpus into language-model training data."""
