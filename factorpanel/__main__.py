"""Entry point for ``python -m factorpanel`` and ``spark-submit``."""

from factorpanel.cli import main

if __name__ == "__main__":
    main()
