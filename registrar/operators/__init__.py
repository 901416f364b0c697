"""Table jobs: cleaning, validation, matching, journals, analytics, audit and search."""
