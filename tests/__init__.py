"""Tests for the paceline library."""
