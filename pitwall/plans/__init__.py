"""Analytics plans built from the flat race tables, and the export pipelines."""
