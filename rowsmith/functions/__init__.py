"""Column functions: strict casts, record-expression logic, list functions,
JSON document walks and log patterns."""
