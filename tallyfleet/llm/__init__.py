"""Operators that turn a raw text corpus into training data. No other subpackage depends on them."""
