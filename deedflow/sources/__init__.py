"""File and database tables, and the shared scratch folder for staging intermediate results."""
