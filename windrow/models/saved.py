"""Single-file JSON persistence for models with few parameters."""

import json
from dataclasses import asdict

from pyspark.sql import SparkSession

from windrow.sources.files import FileSystemClient


class JsonSerializable:
    """Mixin that adds `save` and `load` to dataclasses with JSON-serializable fields."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file. An existing file is never overwritten."""
        FileSystemClient(spark, path).write_text(
            path, json.dumps(asdict(self), indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str):
        """Load a model written by `save`."""
        return cls(**json.loads(FileSystemClient(spark, path).read_text(path)))
