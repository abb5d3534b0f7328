"""Entry point for ``python -m separatrix`` and ``spark-submit``."""

from separatrix.cli import main

if __name__ == "__main__":
    main()
