"""Named jobs and reports: each reads its tables from a folder and returns a DataFrame."""
