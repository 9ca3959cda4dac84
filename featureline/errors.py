"""Exceptions raised for invalid input, conflicting writes and failed lookups."""


class SchemaError(ValueError):
    """A table does not match the required schema. `columns` lists the offending columns."""

    def __init__(self, message: str, columns: list[str]):
        super().__init__(f"{message}: {', '.join(columns)}")
        self.columns = columns


class NotFoundError(LookupError):
    """A table, snapshot, model version or alias does not exist."""


class WriteConflictError(RuntimeError):
    """Another writer committed to the same target first. No part of this write is visible."""


class ArrivalOrderError(RuntimeError):
    """A stream received out-of-order input, and the output already emitted cannot be retracted."""
