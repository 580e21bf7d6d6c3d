"""Save and load stages in Spark ML's directory layout, so that they can be part of a saved Pipeline."""

import json
import time
from typing import Any, Self

from pyspark.ml.param import Params
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import SparkSession

from bellfield.errors import InvalidModel
from bellfield.sources.storage import StoragePath, parse_json_object

_INCOMPLETE_MARKER = "unfinished"


class Persistent(Params, MLReadable, MLWritable):
    """A stage that saves its class, uid and parameters under ``metadata/`` and any model data under ``data/``."""

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)

    def _metadata(self) -> dict[str, Any]:
        return {
            "class": f"{type(self).__module__}.{type(self).__name__}",
            "uid": self.uid,
            "paramMap": {param.name: value for param, value in self._paramMap.items()},
            "defaultParamMap": {
                param.name: value for param, value in self._defaultParamMap.items()
            },
        }

    @classmethod
    def _checked_metadata(cls, text: str, source: str) -> dict[str, Any]:
        metadata = parse_json_object(text)
        if metadata is None:
            raise InvalidModel(f"the metadata of {source} is not a JSON object")
        if metadata.get("class") not in (
            cls.__name__,
            f"{cls.__module__}.{cls.__name__}",
        ):
            raise InvalidModel(
                f"{source} has class {metadata.get('class')!r}, not {cls.__name__}"
            )
        return metadata

    def _restore(self, metadata: dict[str, Any]) -> Self:
        """Restore the uid and parameters from metadata, ignoring unknown parameters and null values."""
        if metadata.get("uid") is not None:
            self._resetUid(metadata["uid"])
        saved_params = metadata.get("paramMap")
        if isinstance(saved_params, dict):
            param_names = [param.name for param in self.params]
            self._set(
                **{
                    name: saved_params[name]
                    for name in param_names
                    if saved_params.get(name) is not None
                }
            )
        return self

    def _save_data(
        self, spark: SparkSession, path: str, options: dict[str, str]
    ) -> None:
        """Save any model data that is not stored in parameters. No-op by default."""

    @classmethod
    def _load_data(cls, spark: SparkSession, path: str) -> Self:
        return cls()


class _Writer(MLWriter):
    def __init__(self, stage: Persistent) -> None:
        super().__init__()
        self._stage = stage

    def save(self, path: str) -> None:
        """Save the stage. Overwriting replaces only the stage's own files and preserves the rest of the folder."""
        if not self.shouldOverwrite and StoragePath(self.sparkSession, path).exists():
            raise FileExistsError(
                f"{path} already exists; use write().overwrite().save(path) to replace it"
            )
        self.saveImpl(path)

    def saveImpl(self, path: str) -> None:
        """Invalidate the metadata first and write it last, so that an interrupted save cannot be loaded."""
        spark = self.sparkSession
        metadata_path = StoragePath(spark, f"{path}/metadata/part-00000")
        metadata_path.write_text(_INCOMPLETE_MARKER)
        self._stage._save_data(spark, f"{path}/data", self.optionMap)
        extra_metadata = {
            "timestamp": round(time.time() * 1000),
            "sparkVersion": spark.version,
        }
        metadata_path.write_text(json.dumps(self._stage._metadata() | extra_metadata))


class _Reader(MLReader):
    def __init__(self, stage_class: type[Persistent]) -> None:
        super().__init__()
        self._stage_class = stage_class

    def load(self, path: str) -> Persistent:
        metadata_dir = StoragePath(self.sparkSession, f"{path}/metadata")
        part_files = metadata_dir.names("part-*")
        if not part_files:
            raise InvalidModel(f"nothing is saved at {path}")
        text = (metadata_dir / part_files[0]).read_text()
        if text == _INCOMPLETE_MARKER:
            raise InvalidModel(f"saving to {path} was interrupted or is still going on")
        metadata = self._stage_class._checked_metadata(text, str(path))
        stage = self._stage_class._load_data(self.sparkSession, f"{path}/data")
        if (metadata_dir / part_files[0]).read_text() != text:
            raise InvalidModel(f"{path} was overwritten while it was being loaded")
        return stage._restore(metadata)
