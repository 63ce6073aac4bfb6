"""Tests for the corpus operators. All texts, credentials and addresses are synthetic."""
