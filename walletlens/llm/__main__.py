"""Command-line entry point for corpus jobs: ``python -m walletlens.llm JOB --source FOLDER``."""

from walletlens.cli import main
from walletlens.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
