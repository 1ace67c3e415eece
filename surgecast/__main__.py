"""Entry point for ``python -m surgecast`` and for ``spark-submit``."""

from surgecast.cli import main

if __name__ == "__main__":
    main()
