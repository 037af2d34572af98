"""Small file operations on the cluster's file system (HDFS, S3, local).

Markers and commit logs are tiny files written through Hadoop's FileSystem
API, so they work wherever Spark's tables live.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Storage:
    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def write_text(self, path: str, text: str) -> None:
        """Write a small file, replacing any previous one."""
        out = self._fs(path).create(self._path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def create_text(self, path: str, text: str) -> bool:
        """Write a small file unless there is one already; tell whether it was written."""
        try:
            out = self._fs(path).create(self._path(path), False)
        except Py4JJavaError:
            if self.exists(path):
                return False
            raise
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return True

    def read_text(self, path: str) -> str:
        fs = self._fs(path)
        stream = fs.open(self._path(path))
        try:
            length = fs.getFileStatus(self._path(path)).getLen()
            buf = self._jvm.java.io.ByteArrayOutputStream()
            self._jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, buf, max(int(length), 1), False)
            return bytes(buf.toByteArray()).decode("utf-8")
        finally:
            stream.close()

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs(path).listStatus(self._path(path)))

    def delete(self, path: str) -> None:
        """Remove a file or folder this code created itself."""
        self._fs(path).delete(self._path(path), True)
