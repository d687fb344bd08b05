"""Entry point for ``python -m carequorum`` and ``spark-submit``."""

from carequorum.cli import main

if __name__ == "__main__":
    main()
