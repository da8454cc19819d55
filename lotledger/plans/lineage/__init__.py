"""Analysis of lot lineage gaps in brewery error logs, their causes and their downstream impact."""
