"""Airport reference data and country geocoding."""
