"""Readers and writers: tables, LAS, GeoPackage, CityJSON, SQL databases and 3D tiles."""
