"""Tests for the waymark package."""
