"""Writers for versioned tables and folders, CSV files, named files and workbooks."""
