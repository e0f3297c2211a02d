"""Reusable DataFrame steps: deduplication, typing, imputation, capping, exact quantiles and tiles, distances."""
