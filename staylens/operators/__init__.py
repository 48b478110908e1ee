"""DataFrame -> DataFrame operators: counts, rankings, validation, typing, sketches, models."""
