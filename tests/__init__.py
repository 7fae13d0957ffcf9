"""Tests for placetally."""
