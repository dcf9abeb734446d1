"""Reports and jobs, one module per subject area; each report also has a (spark, folder) form."""
