"""Small-file I/O through the Hadoop FileSystem API, supporting any URI scheme that Spark can read."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

HADOOP_FS_PACKAGE = "org.apache.hadoop.fs"
# Terminator appended to every text file so that truncated writes can be detected.
END_OF_TEXT = "\n"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that other applications can resolve it."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the last line ``write_text`` fully wrote, or an empty string if none. Raise if the file is truncated."""
    text = _read_file(spark, path)
    if text is None:
        # On file systems without atomic replace, there is a brief window in which only the temp file exists.
        return _read_complete_temp_file(spark, path).removesuffix(END_OF_TEXT)
    if not text.endswith(END_OF_TEXT):
        raise OSError(f"{path} is incomplete")
    return text.removesuffix(END_OF_TEXT)


def write_text(spark: SparkSession, path: str, line: str) -> None:
    """Overwrite the file with ``line`` via a temp file. After a crash, reads return either the old or new content."""
    if not exists(spark, path) and _read_complete_temp_file(spark, path):
        _commit_temp_file(spark, path)
    write_bytes(spark, f"{path}.draft", (line + END_OF_TEXT).encode())
    _commit_temp_file(spark, path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to ``path``, overwriting any existing file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(content)


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Raise ``FileExistsError`` if the path exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def _read_file(spark: SparkSession, path: str) -> str | None:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode(errors="replace")


def _read_complete_temp_file(spark: SparkSession, path: str) -> str:
    text = _read_file(spark, f"{path}.draft") or ""
    return text if text.endswith(END_OF_TEXT) else ""


def _commit_temp_file(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    if not file_system.rename(temp_path, hadoop_path):
        rename_enum = getattr(spark._jvm, f"{HADOOP_FS_PACKAGE}.Options$Rename")
        rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context_class = getattr(spark._jvm, f"{HADOOP_FS_PACKAGE}.FileContext")
        file_context = file_context_class.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        file_context.rename(temp_path, hadoop_path, rename_options)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, f"{HADOOP_FS_PACKAGE}.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Use the raw local file system to avoid a checksum file, which cannot be renamed atomically with its data file.
    return (
        file_system.getRawFileSystem()
        if file_system.getScheme() == "file"
        else file_system
    ), hadoop_path
