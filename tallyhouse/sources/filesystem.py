"""Small-file I/O on any file system Spark is configured for, using Spark's credentials."""

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API. File names are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_type(str(path))
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._system.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in ``subfolder``, or an empty list if it does not exist."""
        if not self._system.exists(self._at(subfolder)):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._at(subfolder))
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str, draft: str) -> None:
        """Write ``text`` to the temporary file ``draft``, then rename it to ``name`` so readers never see a partial write."""
        stream = self._system.create(self._at(draft), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._at(name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._at(draft), target
        ):
            raise FileExistsError(
                f"Another run has already published {self.path}/{name}."
            )

    def delete(self) -> None:
        self._system.delete(self._root, True)

    def delete_at_exit(self) -> None:
        self._system.deleteOnExit(self._root)

    def _at(self, name: str):
        return self._path_type(self._root, name)
