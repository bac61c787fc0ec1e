"""Exceptions that callers are expected to handle or report."""


class BallparkError(Exception):
    """Base class for errors whose message can be shown to the user without a traceback."""


class InvalidOptionsError(BallparkError, ValueError):
    """The run options conflict or are out of range."""


class MissingColumnsError(BallparkError, ValueError):
    """A source table is missing required columns."""


class DimensionOverflowError(BallparkError, ValueError):
    """A code dimension has more distinct values than its one-byte code can represent."""


class SnapshotNotFoundError(BallparkError, LookupError):
    """No complete snapshot exists, or the snapshot does not contain the requested table."""


class SnapshotDamaged(BallparkError):
    """A snapshot's files are inconsistent with its manifest or with each other."""


class PublishError(BallparkError):
    """The destination is not writable, or its contents do not match what was uploaded."""
