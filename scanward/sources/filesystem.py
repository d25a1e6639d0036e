"""List and rename files through the Hadoop FileSystem that Spark resolves for a path."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def uri(self) -> str:
        return (
            self._file_system.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path(self.path))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob. All paths are fetched from the JVM in a single call."""
        statuses = self._glob(pattern)
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("//\n")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split("//\n")
        )

    def has(self, pattern: str) -> bool:
        return bool(self._glob(pattern))

    def make(self, name: str) -> None:
        self._file_system.mkdirs(self._hadoop_path(f"{self.path}/{name}"))

    def rename(self, name: str, new_name: str) -> None:
        """Rename without overwriting, creating the parent directory of `new_name` if needed."""
        source, target = (
            self._hadoop_path(f"{self.path}/{entry}") for entry in (name, new_name)
        )
        self._file_system.mkdirs(target.getParent())
        if self._file_system.exists(target) or not self._file_system.rename(
            source, target
        ):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def _glob(self, pattern: str) -> object:
        return self._file_system.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
