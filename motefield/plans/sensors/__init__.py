"""Sensor analyses over the stored records: version history, fault detection and time series."""
