"""Models fitted to the stored records: forecasts, daily profiles, and site and weather effects."""
