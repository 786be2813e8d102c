"""Exceptions that a scheduler or caller is expected to handle."""


class MonitorError(Exception):
    """Base class for all exceptions this library raises intentionally."""


class ParameterError(MonitorError, ValueError):
    """A job received an invalid parameter."""


class SchemaError(MonitorError, ValueError):
    """A required column is missing or has an unsupported type."""


class UnreadableCostError(MonitorError):
    """A job in strict mode encountered an unparseable cost."""


class ConcurrentWriteError(MonitorError):
    """Another job modified a stored table first. Nothing was committed, so retry the job."""


class AlertError(MonitorError):
    """A quality gate failed. Raised only after all writes have completed."""

    # Schedulers match on this text to route the failure to the chat channel.
    MESSAGE = "ERRO ENCONTRADO"

    def __init__(self, message: str = MESSAGE) -> None:
        super().__init__(message)
