"""Spatial joins and geometry operators. Nearby geometries are matched with equi-joins on grid cells."""
