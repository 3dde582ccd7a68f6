"""Address extract processing: gazetteer import, data quality, change feed and spatial analysis."""
