"""Errors raised when input does not satisfy the rules of a job's working record."""

from __future__ import annotations


class InvalidInputError(ValueError):
    """The input cannot be bound to the working record.

    ``problems`` maps each offending column to a short description, for
    example ``{"hotel_market": "3 null, 2 invalid"}`` or a type mismatch.
    """

    def __init__(self, problems: dict[str, str]):
        self.problems = dict(problems)
        detail = "; ".join(f"{col}: {msg}" for col, msg in self.problems.items())
        super().__init__(f"input rejected, columns {sorted(self.problems)}: {detail}")


class UnsafeLocationError(ValueError):
    """Two output locations are equal or one contains the other."""
