"""Command-line interface: one subcommand per job, with tables passed as options."""
