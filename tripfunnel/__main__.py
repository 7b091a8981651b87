"""Entry point for ``python -m tripfunnel`` and for ``spark-submit``."""

from tripfunnel.cli import main

if __name__ == "__main__":
    main()
