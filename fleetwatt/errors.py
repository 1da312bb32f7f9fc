"""Exceptions for expected job failures, with actionable messages for operators."""


class FleetwattError(Exception):
    """Base class for errors caused by bad input rather than by a bug."""


class MissingInputError(FleetwattError, FileNotFoundError):
    """Raised when a required table, report or model is missing or incomplete."""


class MissingColumnsError(FleetwattError, ValueError):
    """Raised when a table is missing required columns."""


class NoUsableRowsError(FleetwattError, ValueError):
    """Raised when no rows remain after filtering out unusable ones."""


class DataQualityError(FleetwattError, ValueError):
    """Raised when telemetry violates a validation rule."""


class RejectedFilesError(DataQualityError):
    """Raised when a strict load rejects files. ``count`` is the number of rejected files."""

    def __init__(self, count: int, error_messages: list[str]):
        truncation_note = (
            [f"and {count - len(error_messages)} more"]
            if count > len(error_messages)
            else []
        )
        super().__init__(
            "\n  ".join([f"Files rejected: {count}", *error_messages, *truncation_note])
        )
        self.count = count
