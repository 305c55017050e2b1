"""Tests for the corpus operators. All texts and addresses are synthetic."""
