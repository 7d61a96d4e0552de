"""Versioned storage for Spark ML pipeline models."""

from pyspark.ml import PipelineModel

from tillstream.storage.workspace import Workspace

_VERSION_PREFIX = "version="


class ModelStore:
    """Stores the versions of one model. Each version is immutable and published atomically."""

    def __init__(self, workspace: Workspace, name: str):
        self._workspace = workspace
        self.path = workspace.folder("models", name)

    def versions(self) -> list[int]:
        """Return the saved versions in ascending order."""
        return self._workspace.files.numbers(self.path, _VERSION_PREFIX)

    def save(self, model: PipelineModel) -> None:
        """Publish `model` as the next version."""
        version = max(self.versions(), default=0) + 1
        with self._workspace.files.publishing(
            f"{self.path}/{_VERSION_PREFIX}{version}"
        ) as staging_dir:
            model.save(staging_dir)

    def load(self) -> PipelineModel:
        """Load the latest version."""
        if not (versions := self.versions()):
            raise FileNotFoundError(f"no model has been saved in {self.path}")
        return PipelineModel.load(f"{self.path}/{_VERSION_PREFIX}{versions[-1]}")
