"""Entry point for ``python -m deedflow`` and ``spark-submit``."""

from deedflow.cli.main import main

if __name__ == "__main__":
    main()
