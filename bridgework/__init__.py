"""Revenue-movement analysis and table profiling for folders of spreadsheet and CSV exports.

Every operator is a plain function from DataFrames to a DataFrame, keyed by
``dataset_id`` (and ``version`` where snapshots matter), so one Spark job covers
every dataset of an export folder at once.
"""

__all__ = ["ExportFolder"]


def __getattr__(name):
    if name == "ExportFolder":
        from bridgework.plans.folder import ExportFolder

        return ExportFolder
    raise AttributeError(name)
