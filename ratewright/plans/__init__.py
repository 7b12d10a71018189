"""Batch jobs that compose operators into idempotent steps that write tables."""
