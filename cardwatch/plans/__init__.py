"""Named jobs over a folder of raw tables, end-to-end runs, loads and the monitoring SQL."""
