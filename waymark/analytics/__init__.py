"""Reports on cities, hotels, places and weather, built on the staging models."""
