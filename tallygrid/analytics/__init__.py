"""Reports and models built on the panel data.

*Cells* are rows with one finite `value` per `area_code`, `indicator_code` and `year`, as returned
by `tallygrid.warehouse.staged.area_cells`. *Scorable* rows may contain duplicate cell keys.
"""
