"""Domain logic shared by all jobs: person and house validation, and mapping to the target."""
