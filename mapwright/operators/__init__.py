"""Table-level operators: ``DataFrame -> DataFrame`` building blocks."""
