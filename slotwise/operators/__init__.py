"""DataFrame operators: each takes DataFrames (and a Policy) and returns a
lazy DataFrame.  None collects rows to the driver or reads the clock."""
