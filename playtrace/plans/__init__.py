"""Runnable jobs: full builds, daily refreshes and reports over given tables."""
