"""DataFrame-to-DataFrame transformations. Operators are independent of input and output paths."""
