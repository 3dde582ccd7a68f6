"""Web Feature Service (WFS) data: administrative features, service boundaries and management areas."""
