"""Entry point for ``python -m farflung``."""

from farflung.jobs.cli import main

if __name__ == "__main__":
    main()
