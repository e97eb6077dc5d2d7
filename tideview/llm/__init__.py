"""Operators that clean, filter and mix text for language-model training."""
