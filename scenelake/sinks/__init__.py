"""Writers for catalog tables, incremental tables and image files."""
