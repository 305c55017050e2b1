"""Tests for the factorpanel library."""
