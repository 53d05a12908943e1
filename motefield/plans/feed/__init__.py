"""Transform raw feed responses into validated, reshaped readings with AQI values."""
