"""Small-file I/O through the Hadoop FileSystem API, which supports any path Spark can write to."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a file path, since Spark's readers treat every path as a pattern."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


class Location:
    """A file or directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop = spark._jvm.org.apache.hadoop
        self._to_path = self._hadoop.fs.Path
        self._hadoop_path = self._to_path(path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme and host that Spark resolves the path to."""
        return self._files.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._hadoop_path).isDirectory()

    @property
    def modified(self) -> int:
        """The last modification time, in milliseconds since the Unix epoch."""
        return self._files.getFileStatus(self._hadoop_path).getModificationTime()

    @property
    def size(self) -> int:
        """The size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._hadoop_path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def move_to(self, target_path: str) -> None:
        if self._files.exists(self._to_path(target_path)) or not self._files.rename(
            self._hadoop_path, self._to_path(target_path)
        ):
            raise FileExistsError(f"{self.path} could not be moved to {target_path}")

    def read_text(self) -> str:
        return self.read().decode()

    def read(self) -> bytes:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_start(self, num_bytes: int) -> bytes:
        """Read the first ``num_bytes`` bytes of content, decompressing if the file extension indicates a codec."""
        codec = self._hadoop.io.compress.CompressionCodecFactory(
            self._files.getConf()
        ).getCodec(self._hadoop_path)
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(
                (
                    stream if codec is None else codec.createInputStream(stream)
                ).readNBytes(num_bytes)
            )
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create the file atomically by renaming a temporary file. Fails if it already exists."""
        temp_path = self._to_path(
            self._hadoop_path.getParent(), f".draft-{uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._hadoop_path):
            raise FileExistsError(f"{self.path} was created by another writer")


class UniqueDirectory(Location):
    """A randomly named directory under ``parent``. Only these directories support deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._hadoop_path, True)


class TempDirectory(UniqueDirectory):
    """A temporary directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "claimloom")
        self.make_folder()
        self._files.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        super().remove()
        self._files.cancelDeleteOnExit(self._hadoop_path)
