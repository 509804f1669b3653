"""Storage layer: multi-table transactions, published files and intermediate results."""
