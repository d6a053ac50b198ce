"""DataFrame-to-DataFrame operators, independent of storage paths. ``walletlens.plans`` composes them into jobs."""
