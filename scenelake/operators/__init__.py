"""DataFrame transformations.

Core
    lines, blocks       the two packed raster formats, and conversions between them and individual cells
    joins               broadcast joins guarded by a row count, and salting of hot keys
    kernels             small NumPy functions applied per block or per sorted group
    series, calendar    per-position time series, including for tiles with very many scenes
    grids, boxes        footprints and spatial joins
    components          connected components of edge tables

Files
    catalog, deliveries

Single raster or scene
    bands, statistics, audits, pyramids, neighbourhoods, distances, gap_fill, regions, polygons

Across dates, tiles and vector data
    time_series, warp, warp_geometry, mosaics, overlaps, points, parcels
"""
