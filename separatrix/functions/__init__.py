"""Low-level helpers for SQL expressions, seeded random draws and small-matrix linear algebra."""
