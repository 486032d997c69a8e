"""Run NumPy kernels in Python workers, on slices of text small enough to fit in memory."""

import ctypes
import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import talante
from talante.cluster import new_work_dir
from talante.llm.words import sizes_to_offsets, run_starts
from talante.sources.folders import Folder

# Kernels need about 30 bytes of working memory per byte of text.
SLICE_BYTES = 2 * 2**20
_ARCHIVE = "talante-workers.zip"

Kernel = Callable[[pa.Array], Sequence[np.ndarray | pa.Array]]


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on executors where it is not installed, once per session."""
    sc = spark.sparkContext
    if any(path.endswith(_ARCHIVE) for path in sc.listFiles):
        return
    package_dir = Path(talante.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_work_dir(spark, "package"))
    folder.write_file(_ARCHIVE, buffer.getvalue())
    sc.addPyFile((folder / _ARCHIVE).uri)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into row slices that exceed `max_bytes` by at most their last text."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [*run_starts(offsets // max_bytes).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def release_memory() -> None:
    """Release freed memory to the OS, since workers reused across tasks would otherwise hold it."""
    pa.default_memory_pool().release_unused()
    # Only glibc provides or needs malloc_trim.
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)


def results(
    kernel: Kernel, schema: str, text: Column | str, max_bytes: int = SLICE_BYTES
) -> Column:
    """Run `kernel` on slices of a text column and return a struct column matching `schema`."""
    ship_package(SparkSession.active())
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def run_kernel(texts: pa.Array) -> pa.Array:
        outputs = [kernel(texts[rows]) for rows in iter_slices(texts, max_bytes)]
        release_memory()
        structs = [
            pa.StructArray.from_arrays(output, spark_type.names) for output in outputs
        ]
        return pa.concat_arrays(
            [pa.array([], arrow_type), *[s.cast(arrow_type) for s in structs]]
        )

    return run_kernel(text)


def apply_kernel(
    df: DataFrame, kernel: Kernel, schema: str, max_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Run `kernel` on the `text` column and add its outputs as columns, without a shuffle."""
    passthrough = [
        quote_identifier(name)
        for name in df.drop(*StructType.fromDDL(schema).names).columns
    ]
    # Wrap the UDF in a generator so it runs only once, even if a filter on its result is pushed down.
    return df.select(
        *passthrough, F.inline(F.array(results(kernel, schema, "text", max_bytes)))
    )


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier so that it can contain special characters."""
    return "`" + name.replace("`", "``") + "`"
