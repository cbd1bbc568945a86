"""Exception types that callers can handle separately."""


class LoadError(Exception):
    """Base class for this library's exceptions."""


class SourceUnavailable(LoadError):
    """A source could not be fetched completely."""


class InvalidStorageKey(LoadError):
    """A file cannot be stored under this key, for example because a directory has the same name."""


class StorageError(LoadError):
    """The storage backend failed. This does not imply that the file being read is invalid."""


class InvalidSourceFiles(LoadError):
    """Some source files are missing or are not complete Parquet files."""


class SchemaConflict(LoadError):
    """Columns cannot be cast losslessly to a common type."""


class CountMismatch(LoadError):
    """A table's row count does not match its source."""


class TableNameConflict(LoadError):
    """A table name is already used by a catalog object that this library did not publish."""


class RunInProgress(LoadError):
    """Another run is loading the same table."""
