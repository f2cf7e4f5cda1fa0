"""Column-level functions used by the cleaning, flag and metric steps."""
