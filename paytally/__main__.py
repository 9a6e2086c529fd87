"""Entry point for ``python -m paytally``."""

from paytally.cli import main

if __name__ == "__main__":
    main()
