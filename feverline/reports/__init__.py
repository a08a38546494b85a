"""Reports for dashboards and audits. Each is a function that takes DataFrames and returns one DataFrame."""
