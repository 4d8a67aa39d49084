"""End-to-end jobs: the three ranking tasks, batch runs, and (spark, tables folder) entry points."""
