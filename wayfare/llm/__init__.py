"""Operators that prepare text, vectors and web pages for language-model training."""
