"""Entry point for ``python -m gridmill`` and ``spark-submit``."""

from gridmill.cli import main

if __name__ == "__main__":
    main()
