"""Entry point for ``python -m tablework`` and for ``spark-submit``."""

from tablework.cli import main

if __name__ == "__main__":
    main()
