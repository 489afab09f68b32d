"""Column builders: schemas, JSON handling, time, derived measures, checks."""
