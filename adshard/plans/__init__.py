"""Table jobs and reports over the project's tables, each a function of (spark, folder)."""
