"""Composed jobs: full builds, check-gated builds, incremental loads and the
per-query entry points that read raw tables from a data folder."""
