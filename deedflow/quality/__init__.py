"""Data quality reports covering database constraints and checks that a database cannot enforce."""
