"""Hydrology jobs composed from the operators: feeds, sites, climate, features, analyses."""
