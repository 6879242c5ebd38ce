"""Build clean history from source tables: staging, entity resolution, corrections, usage, classification, balances."""
