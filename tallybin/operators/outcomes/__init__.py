"""Business outcome metrics: service levels, inventory, spend and the cost of poor data quality."""
