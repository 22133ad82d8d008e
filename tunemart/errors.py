"""Errors caused by the input data. These are not transient, so they are never retried."""

from datetime import date


class DataError(Exception):
    """Base class for input problems that prevent a job from continuing."""


class MissingFeedError(DataError):
    """Raised when a required input file or folder has not been delivered."""

    def __init__(self, path: str):
        super().__init__(f"nothing has been delivered at {path}")
        self.path = path


class MalformedRecordsError(DataError):
    """Raised when a strict load encounters malformed records."""

    def __init__(self, path: str, count: int):
        super().__init__(f"{count} bad record(s) in {path}")
        self.path = path
        self.count = count


class SqlStatementError(DataError):
    """Raised when a load's SQL is invalid or its result is incompatible with the target table."""

    def __init__(self, target: str, cause: str):
        super().__init__(f"the load of {target} failed and changed nothing: {cause}")


class QualityGateError(DataError):
    """Raised when at least one data quality rule fails."""


class EarlierDateNotLoadedError(DataError):
    """Raised when a run is blocked by an earlier date that has not been loaded."""

    def __init__(self, day: date, earlier: date):
        super().__init__(f"{day} waits for {earlier}, which has not finished")
        self.earlier = earlier
