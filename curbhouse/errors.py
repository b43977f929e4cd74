"""Exceptions raised by jobs."""


class JobError(Exception):
    """A job cannot continue. Previously published data is unchanged."""


class InvalidSourceError(JobError):
    """A source directory is missing a table, or a CSV file is missing a declared column."""


class NotPublishedError(JobError):
    """A store or one of its tables was read before being published."""


class PublishConflictError(JobError):
    """A concurrent writer published to the store after this draft was created."""


class StageFailedError(JobError):
    """A pipeline stage failed, so no downstream stages were started."""
