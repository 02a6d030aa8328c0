"""Batch jobs that transform raw feeds into the validated city mart."""
