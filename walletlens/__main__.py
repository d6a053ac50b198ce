"""Entry point for ``python -m walletlens`` and spark-submit."""

from walletlens.cli import main

if __name__ == "__main__":
    main()
