"""Entry point for ``python -m snapflow`` and ``spark-submit``."""

from snapflow.cli import main

if __name__ == "__main__":
    main()
