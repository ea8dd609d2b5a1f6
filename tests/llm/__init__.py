"""Tests for the corpus operators. All texts, URLs and credentials used here are synthetic."""
