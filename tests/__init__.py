"""Tests for the firmrisk library."""
