"""Validation errors raised when a load rejects its input. A rejected load never modifies a stored table."""


class PitlakeError(ValueError):
    """Base class for all validation errors."""


class BatchIdError(PitlakeError):
    """A run was started with a missing or invalid batch id."""


class SpecError(PitlakeError):
    """A specification or operator references a missing column or is internally inconsistent."""


class SchemaMismatchError(PitlakeError):
    """The input schema is incompatible with the target table or the DataFrame it is being combined with."""


class PartitionError(PitlakeError):
    """A write is incompatible with the target table's partitioning."""
