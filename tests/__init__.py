"""Tests for the martwright library."""
