"""Group landed files by schema and detect drift from the feed's declared schema."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from varve.model.feeds import Feed
from varve.operators.shape import MissingColumnsError, conform_to_schema
from varve.session import run_concurrently

WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}(?=[^/]*$)")
"""Matches the UUID shared by the names of all files from one write."""

GLOB_METACHAR_PATTERN = re.compile(r"[][{}*?\\]")


class SchemaDrift(NamedTuple):
    """A 'renamed', 'retyped', 'missing' or 'new' column in all files with the schema of `file`."""

    file: str
    column_name: str
    change: str
    found: str | None


class SchemaGroup(NamedTuple):
    """The rows of all files that share a schema, and the path of one representative file."""

    file: str
    rows: DataFrame

    def conformed(self, feed: Feed) -> DataFrame:
        """Conform the rows to the feed's schema, keeping undeclared columns as strings."""
        columns = {**feed.landed_columns, **feed.stored_columns(self.rows)}
        new_columns = {
            drift.column_name: "string"
            for drift in self.drift(feed)
            if drift.change == "new"
        }
        try:
            return conform_to_schema(
                self.rows,
                columns | new_columns,
                (*feed.key, *feed.required),
                feed.aliases,
            )
        except MissingColumnsError as error:
            raise MissingColumnsError(f"{error}, in {self.file}") from None

    def drift(self, feed: Feed) -> Iterator[SchemaDrift]:
        actual_types = {
            name: dtype for name, dtype in self.rows.dtypes if not name.startswith("_")
        }
        for name, declared_type in {**feed.landed_columns, **feed.computed}.items():
            source_name = name if name in actual_types else feed.aliases.get(name)
            if source_name not in actual_types:
                if name in feed.columns:
                    yield SchemaDrift(self.file, name, "missing", None)
                continue
            if source_name != name:
                yield SchemaDrift(self.file, name, "renamed", source_name)
            if (dtype := actual_types.pop(source_name)) != declared_type:
                yield SchemaDrift(self.file, name, "retyped", dtype)
        yield from (
            SchemaDrift(self.file, name, "new", dtype)
            for name, dtype in actual_types.items()
        )


def group_files_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> list[SchemaGroup]:
    """Group Parquet files by schema, reading one footer per write and lowercasing column names."""
    files_by_write = defaultdict(list)
    for path in sorted(paths):
        write_id = WRITE_ID_PATTERN.search(path)
        files_by_write[write_id[0] if write_id else path].append(
            GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", path)
        )
    file_groups = list(files_by_write.values())
    schemas = run_concurrently(
        spark, lambda files: spark.read.parquet(files[0]).schema, file_groups
    )

    files_by_schema = {}
    for schema, files in zip(schemas, file_groups):
        files_by_schema.setdefault(schema.simpleString(), (schema, []))[1].extend(files)
    schema_groups = []
    for schema, files in files_by_schema.values():
        df = spark.read.schema(schema).parquet(*files)
        schema_groups.append(
            SchemaGroup(files[0], df.toDF(*(name.lower() for name in schema.names)))
        )
    return schema_groups
