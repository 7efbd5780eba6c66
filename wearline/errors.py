"""The reasons for which a job stops on purpose."""


class WearlineError(Exception):
    """A problem with a job's input, as opposed to a fault in the cluster or the code."""


class MissingInputError(WearlineError):
    """A table, or a column that it must have, is not there."""


class DataQualityError(WearlineError):
    """Rows break a rule that the caller asked to enforce."""


class TrainingError(WearlineError):
    """No model can be fitted to the given rows."""


class ModelError(WearlineError):
    """A saved model is absent or incomplete."""


class OutputError(WearlineError):
    """There is nowhere to write, or something else is in the way."""


class SettingError(WearlineError):
    """The session has a setting under which a job would give wrong results."""
