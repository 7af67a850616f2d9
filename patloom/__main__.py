"""Entry point for ``python -m patloom`` and ``spark-submit``."""

from patloom.cli import main

if __name__ == "__main__":
    main()
