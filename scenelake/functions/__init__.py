"""Column expressions for paths, file names, timestamps, georeferencing, map projections and spectral values."""
