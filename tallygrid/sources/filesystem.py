"""Folder operations on any file system that Spark can access (HDFS, object stores, local disk)."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


class StoragePath:
    """A path on cluster storage, with file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self.spark, f"{self._location}/{name}")

    def __str__(self) -> str:
        return self._location

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def list_names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        fs, path = self.hadoop()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def matching_names(self, pattern: str) -> list[str]:
        """Return the entry names in this folder that match a glob pattern."""
        fs, path = (self / pattern).hadoop()
        return [status.getPath().getName() for status in fs.globStatus(path) or []]

    def make_folder(self) -> None:
        fs, path = self.hadoop()
        fs.mkdirs(path)

    def create_marker(self) -> None:
        """Create an empty marker file at this path. Fails if the file already exists."""
        fs, path = self.hadoop()
        fs.create(path, False).close()

    def move_to(self, target: "StoragePath") -> None:
        fs, path = self.hadoop()
        if not fs.rename(path, target.hadoop()[1]):
            raise OSError(f"could not move {self} to {target}")

    def parquet_rows(self) -> int:
        """Return the row count from this Parquet file's footer."""
        fs, path = self.hadoop()
        jvm = self.spark.sparkContext._jvm
        hadoop_conf = fs.getConf()
        input_file_cls, options_cls, reader_cls = (
            getattr(jvm, f"org.apache.parquet.{name}")
            for name in (
                "hadoop.util.HadoopInputFile",
                "HadoopReadOptions",
                "hadoop.ParquetFileReader",
            )
        )
        input_file = input_file_cls.fromPath(path, hadoop_conf)
        with closing(
            reader_cls.open(input_file, options_cls.builder(hadoop_conf).build())
        ) as reader:
            return reader.getRecordCount()

    def hadoop(self) -> tuple:
        """Return the underlying Hadoop `FileSystem` and `Path`."""
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self._location)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return a scan's input file URIs in a `value` column. The file list stays in the JVM."""
    spark = scan.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(scan._jdf.inputFiles()).toSeq()
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
