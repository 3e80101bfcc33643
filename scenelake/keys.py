"""Key columns that identify scenes, rasters, lines, cell positions and blocks."""

SCENE = ("tile", "acquired_at")
RASTER = (*SCENE, "band")
LINE = (*RASTER, "row_no")
SCENE_LINE = (*SCENE, "row_no")
POSITION = ("row_no", "col_no")
BLOCK = ("block_row", "block_col")
