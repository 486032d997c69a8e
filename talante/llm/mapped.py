"""Arrays written to shared storage by tasks and memory-mapped by workers.

A model stored this way is never collected into a single process, and workers on the same machine
share one copy of it in the page cache.
"""

import uuid
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from talante.cluster import new_work_dir
from talante.llm.workers import ship_package
from talante.sources.folders import Folder

# Half of Linux's default per-process limit on memory mappings (vm.max_map_count).
_MAX_OPEN_FILES = 32_768


@dataclass(frozen=True)
class ArrayFolder:
    """A folder of Arrow files, each containing a few named arrays."""

    uri: str

    @classmethod
    def create(cls, spark: SparkSession, purpose: str) -> "ArrayFolder":
        """A new folder inside `spark.checkpoint.dir`."""
        ship_package(spark)
        return cls(Folder(spark, new_work_dir(spark, purpose)).uri)

    @property
    def mounted(self) -> bool:
        """Whether the folder is mounted on every machine's local file system."""
        return self.uri.startswith("file:")

    def write(self, arrays: dict[str, np.ndarray | pa.Array]) -> str:
        """Write the arrays to an Arrow file from within a task, and return the file name.

        Each attempt uses a unique name, and only names returned by successful tasks are read, so
        task failures and retries are safe.
        """
        filesystem, path = fs.FileSystem.from_uri(self.uri.removeprefix("file:"))
        filesystem.create_dir(path)
        file_name = f"{uuid.uuid4().hex}.arrow"
        columns = [
            pa.LargeListArray.from_arrays([0, len(arr)], arr) for arr in arrays.values()
        ]
        batch = pa.record_batch(columns, list(arrays))
        with filesystem.open_output_stream(f"{path}/{file_name}") as sink:
            with pa.ipc.new_file(sink, batch.schema) as writer:
                writer.write(batch)
        return file_name

    def distribute(self, spark: SparkSession) -> None:
        """Distribute the folder to executors unless it is mounted. Call after all writes finish."""
        if not self.mounted and Folder(spark, self.uri).exists():
            spark.sparkContext.addFile(self.uri, recursive=True)

    def read(self, file_name: str) -> dict[str, np.ndarray | pa.Array]:
        """Memory-map a file on a worker (zero-copy), returning integer arrays as NumPy arrays."""
        if self.mounted:
            return _load_memory_mapped(f"{self.uri.removeprefix('file:')}/{file_name}")
        return _load_memory_mapped(
            SparkFiles.get(f"{self.uri.rpartition('/')[2]}/{file_name}")
        )


@lru_cache(_MAX_OPEN_FILES)
def _load_memory_mapped(path: str) -> dict[str, np.ndarray | pa.Array]:
    with pa.memory_map(path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    arrays = {name: batch[name].values for name in batch.column_names}
    return {
        name: array.to_numpy() if pa.types.is_integer(array.type) else array
        for name, array in arrays.items()
    }
