"""District plans: shapefile import, geometry validation and metrics, and spatial lookup of addresses."""
