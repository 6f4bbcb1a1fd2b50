"""DataFrame operators: sheet discovery, ledger extraction, bridges, trends, profiles and requests."""
