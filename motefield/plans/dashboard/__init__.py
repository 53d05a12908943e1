"""Datasets for the air-quality dashboard: panels, selectors, exports and maps."""
