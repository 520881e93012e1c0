"""File system operations that Spark's readers and writers do not provide."""

from collections.abc import Callable, Sequence
from functools import partial
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from ebbline.parallel import run_in_parallel

STAGING_PREFIX = "_staging-"

_FILES_PER_BATCH = 100


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that supports any location Spark can write to.

    No table data passes through this class: it only manages files and stores small metadata files.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        hadoop = spark._jvm.org.apache.hadoop
        self._path_class = hadoop.fs.Path
        self._paths_of = hadoop.fs.FileUtil.stat2Paths
        self._as_sequence = spark._jvm.scala.Predef.genericWrapArray
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is an existing file rather than a folder."""
        fs, hadoop_path = self._resolve(path)
        return fs.isFile(hadoop_path)

    def entries(self, folder: str) -> list[str]:
        """List the names of all entries in ``folder``, or return an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(folder)
        if not fs.exists(hadoop_path):
            return []
        # Fetch the listing from the JVM as one string; a Py4J call per entry would take minutes on a large table.
        listing = self._as_sequence(
            self._paths_of(fs.listStatus(hadoop_path))
        ).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.split("\n") if path)

    def names(self, folder: str) -> list[str]:
        """List the entries in ``folder``, excluding those Spark treats as hidden or metadata files."""
        return [
            name
            for name in self.entries(folder)
            if name[0] != "." and (name[0] != "_" or "=" in name)
        ]

    def move(self, source: str, destination: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        fs, destination_path = self._resolve(destination)
        if not fs.exists(destination_path.getParent()):
            fs.mkdirs(destination_path.getParent())
        if fs.exists(destination_path) or not fs.rename(
            self._path_class(source), destination_path
        ):
            raise OSError(f"could not move {source} to {destination}")

    def move_into(
        self, source: str, file_names: Sequence[str], destination: str
    ) -> None:
        """Move uniquely named files from one folder to another in parallel."""
        fs, destination_path = self._resolve(destination)

        def move_file(name: str) -> None:
            if not fs.rename(
                self._path_class(f"{source}/{name}"),
                self._path_class(f"{destination}/{name}"),
            ):
                raise OSError(f"could not move {source}/{name} to {destination}")

        if file_names and not fs.exists(destination_path):
            fs.mkdirs(destination_path)
        self._for_each(file_names, move_file)

    def delete_files(self, folder: str, file_names: Sequence[str]) -> None:
        """Delete individual files written by this process; the ``disposal`` module tracks ownership."""
        fs, _ = self._resolve(folder)

        def delete_file(name: str) -> None:
            if not fs.delete(self._path_class(f"{folder}/{name}"), False):
                raise OSError(f"could not delete {folder}/{name}")

        self._for_each(file_names, delete_file)

    def delete_if_empty(self, folder: str) -> bool:
        """Delete a folder created by this process if it is empty, and return whether it was deleted."""
        fs, hadoop_path = self._resolve(folder)
        try:
            return not self.entries(folder) and fs.delete(hadoop_path, False)
        except Py4JJavaError:
            if self.entries(folder):
                return False
            raise

    def _for_each(self, names: Sequence[str], action: Callable[[str], None]) -> None:
        batches = [
            names[start : start + _FILES_PER_BATCH]
            for start in range(0, len(names), _FILES_PER_BATCH)
        ]
        run_in_parallel(
            self._spark, [partial(list, map(action, batch)) for batch in batches]
        )

    def write_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/.{name}.draft"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def read_text(self, path: str) -> str:
        """Read the contents of a file created by ``write_text``."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class StagingFolder:
    """A unique folder, next to the target tables, where one transaction attempt stages its files.

    Only the attempt that generated the folder name can delete it.
    """

    def __init__(self, files: HadoopFileSystem, parent_folder: str):
        self._files = files
        self.path = f"{parent_folder}/{STAGING_PREFIX}{uuid4().hex}"

    def discard(self) -> None:
        """Delete the folder after its transaction has been published or aborted."""
        fs, hadoop_path = self._files._resolve(self.path)
        fs.delete(hadoop_path, True)
