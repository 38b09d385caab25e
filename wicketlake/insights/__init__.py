"""Ratings, entity resolution, estimates and forecasts derived from the marts."""
