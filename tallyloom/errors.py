"""Exceptions raised by Tallyloom jobs."""


class TallyloomError(Exception):
    """Base class for errors that abort a job. Tables remain in their last committed state."""


class ConstraintError(TallyloomError):
    """Rows violate a table's schema, key or value constraints."""


class LoadOrderError(TallyloomError):
    """A load is out of sequence with the data already stored."""


class ConcurrentWriteError(TallyloomError):
    """Another writer committed to the table first."""


class UnknownPlaylistError(TallyloomError):
    """A requested playlist name is not configured."""
