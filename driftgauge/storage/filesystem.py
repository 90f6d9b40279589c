"""File system operations not provided by the DataFrame reader and writer APIs."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


class FileSystem:
    """A Hadoop FileSystem wrapper that resolves paths with the session's configuration, as Spark does."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._api = spark._jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str):
        hadoop_path = self._api.Path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether the path is an existing directory."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI for use outside Spark."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def depth(self, path: str) -> int:
        """Return the number of path components below the file system root."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).depth()

    def _matches(self, directory: str, pattern: str):
        fs, hadoop_path = self._resolve(directory)
        return (
            fs.listStatus(hadoop_path, self._api.GlobFilter(pattern))
            if fs.exists(hadoop_path)
            else []
        )

    def file_names(self, directory: str, pattern: str) -> list[str]:
        """List the file names in a directory that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._matches(directory, pattern)
            if status.isFile()
        ]

    def folder_names(self, directory: str, pattern: str) -> list[str]:
        """List the subdirectory names in a directory that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._matches(directory, pattern)
            if status.isDirectory()
        ]

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the lexicographically last name in a directory that matches a glob pattern, or `None`."""
        fs, hadoop_path = self._resolve(f"{escape_glob(directory)}/{pattern}")
        matches = fs.globStatus(hadoop_path)
        return matches[-1].getPath().getName() if matches else None

    def n_bytes(self, directory: str) -> int:
        """Return the total size in bytes of all files in a directory."""
        fs, hadoop_path = self._resolve(directory)
        return fs.getContentSummary(hadoop_path).getLength()

    def remove_folder(self, path: str) -> None:
        """Recursively delete a directory written by this run."""
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)

    def first_bytes(self, uri: str, n_bytes: int) -> bytes:
        """Read the first `n_bytes` of the file at a percent-encoded URI, decompressing based on its extension."""
        hadoop_path = self._api.Path(self._jvm.java.net.URI(uri))
        codec = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._conf
        ).getCodec(hadoop_path)
        stream = hadoop_path.getFileSystem(self._conf).open(hadoop_path)
        try:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(
                    n_bytes
                )
            )
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        """Read and parse a small JSON file."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, path: str, content: Any) -> None:
        """Atomically create a small JSON file."""
        fs, hadoop_path = self._resolve(path)
        temp_path = self._api.Path(
            hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(
                f"could not create {path}; is another job writing there?"
            )
