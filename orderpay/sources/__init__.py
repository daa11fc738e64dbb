"""Reading and writing: typed Parquet tables, the monthly CSV and JSON Lines
export files, landing files held as text lines, and report folders."""
