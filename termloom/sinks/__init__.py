"""Writers: published tables, CSV pivots and styled workbooks."""
