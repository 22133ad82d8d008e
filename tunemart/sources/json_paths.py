"""Mappings from JSON paths to schema columns."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructType

from tunemart.storage.files import Files

JsonPath = tuple[str | int, ...]

_STEP_PATTERN = re.compile(
    r"""\.([^.\[\]*\s]+)|\['([^']*)'\]|\["([^"]*)"\]|\[([0-9]+)\]"""
)
_PATH_PATTERN = re.compile(rf"\$(?!\[[0-9])(?:{_STEP_PATTERN.pattern})+")


@dataclass(frozen=True)
class JsonMapping:
    """A schema with one JSON path, made of object keys and array indexes, for each column."""

    schema: StructType
    paths: tuple[JsonPath, ...]

    def __post_init__(self) -> None:
        if len(self.paths) != len(self.schema):
            raise ValueError(
                f"{len(self.paths)} JSON paths were given for {len(self.schema)} columns"
            )

    @classmethod
    def by_name(cls, schema: StructType) -> JsonMapping:
        """Map each column to the top-level key with exactly the same name."""
        return cls(schema, tuple((name,) for name in schema.names))

    @classmethod
    def by_paths(cls, schema: StructType, paths: Sequence[str]) -> JsonMapping:
        """Map paths such as `$.device.kind`, `$['net.type']` or `$.flags[0]` to columns by position."""
        return cls(schema, tuple(_parse_json_path(path) for path in paths))

    @classmethod
    def from_document(
        cls, spark: SparkSession, schema: StructType, file_path: str
    ) -> JsonMapping:
        """Load the paths from a file of the form `{"jsonpaths": [...]}`."""
        content = json.loads(Files(spark, file_path).read_text(file_path))
        paths = content.get("jsonpaths") if isinstance(content, dict) else None
        if not isinstance(paths, list):
            raise ValueError(f"{file_path} has no list under the key 'jsonpaths'")
        return cls.by_paths(schema, paths)

    def typed_columns(self) -> JsonMapping:
        """Return the mapping for non-string columns, the only ones that can fail type validation."""
        typed_indexes = [
            index
            for index, field in enumerate(self.schema)
            if field.dataType != StringType()
        ]
        return JsonMapping(
            StructType([self.schema[i] for i in typed_indexes]),
            tuple(self.paths[i] for i in typed_indexes),
        )


def _parse_json_path(path: str) -> JsonPath:
    if not isinstance(path, str) or not _PATH_PATTERN.fullmatch(path):
        raise ValueError(
            f"{path!r} is not a path to a single value inside a JSON object"
        )
    steps = tuple(
        int(index) if index else "".join(keys)
        for *keys, index in _STEP_PATTERN.findall(path)
    )
    if len(steps) > 1 and not all(re.fullmatch("[^'?]+", str(step)) for step in steps):
        raise ValueError(
            f"the keys of the nested path {path!r} must not be empty or hold ' or ?"
        )
    return steps
