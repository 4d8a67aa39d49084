"""Preparing language-model training text: tokenizing, scoring, filtering, deduplicating, mixing."""
