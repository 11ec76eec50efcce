"""Entry point for ``python -m skytill`` and ``spark-submit``."""

from skytill.cli import main

if __name__ == "__main__":
    main()
