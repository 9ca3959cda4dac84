"""File operations not covered by the DataFrame API, for any file system that the session can access."""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from featureline.errors import WriteConflictError


def join_path(folder: str, *names: str) -> str:
    """Join `folder` and `names` into a slash-separated path."""
    return "/".join([str(folder).rstrip("/"), *names])


class Folder:
    """A directory on a Hadoop file system. All names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path_class = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path_class(self.path).getFileSystem(self._settings)

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, which is unambiguous across processes and libraries."""
        return (
            self._system.makeQualified(self._path_class(self.path))
            .toUri()
            .toASCIIString()
        )

    def exists(self, name: str) -> bool:
        return self._system.exists(self._resolve(name))

    def is_file(self, name: str) -> bool:
        return self._system.isFile(self._resolve(name))

    def file_sizes(self, name: str, limit: int) -> list[int]:
        """Return the sizes in bytes of up to `limit` non-empty files at or under `name`."""
        if not self.exists(name):
            return []
        files = self._system.listFiles(self._resolve(name), True)
        sizes = []
        while len(sizes) < limit and files.hasNext():
            if size := files.next().getLen():
                sizes.append(size)
        return sizes

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._resolve(name))
        )

    def create(self) -> None:
        self._system.mkdirs(self._path_class(self.path))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a staging file and renaming it."""
        staging_name = self.draft_name()
        stream = self._system.create(self._resolve(staging_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(staging_name, name)

    @staticmethod
    def draft_name() -> str:
        """Return a unique staging name. The leading underscore makes Spark readers skip it."""
        return f"_draft-{uuid.uuid4().hex}"

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or directory to `name`. An existing target is never overwritten."""
        target = self._resolve(name)
        self._system.mkdirs(target.getParent())
        # Unlike FileSystem.rename, FileContext.rename fails on every file system if the target exists.
        context = self._hadoop.FileContext.getFileContext(
            target.toUri(), self._settings
        )
        no_options = self._gateway.new_array(self._hadoop.Options.Rename, 0)
        try:
            context.rename(self._resolve(staging_name), target, no_options)
        except Py4JJavaError as error:
            if self.exists(name):
                raise WriteConflictError(
                    f"{join_path(self.path, name)} already exists"
                ) from error
            raise

    def _resolve(self, name: str):
        return self._system.makeQualified(self._path_class(join_path(self.path, name)))
