"""Plans compose operators into named datasets, each built lazily and at most once per run."""
