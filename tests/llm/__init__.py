"""Tests for the corpus operators. All texts, pages and addresses are synthetic."""
