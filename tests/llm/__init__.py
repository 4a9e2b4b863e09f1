"""Tests for the corpus operators. All texts, languages and credentials in this package are synthetic."""
