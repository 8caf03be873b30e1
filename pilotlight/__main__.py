"""Entry point for ``python -m pilotlight`` and for ``spark-submit``."""

from pilotlight.cli import main

if __name__ == "__main__":
    main()
