"""Helpers for tasks to write binary files to a shared folder and memory-map them.

Each task attempt writes to a unique file name and returns that name as a row. Only the names in
Spark's committed output are ever read, so a failed or retried task cannot corrupt a file.
"""

import mmap
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyarrow import NativeFile, fs


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, NativeFile]]:
    """Create a uniquely named file in `folder` and yield its name and output stream."""
    file_system, path = fs.FileSystem.from_uri(folder)
    file_system.create_dir(path)
    name = f"{uuid.uuid4().hex}{suffix}"
    with file_system.open_output_stream(f"{path}/{name}", compression=None) as file:
        yield name, file


def write_file(folder: str, suffix: str, chunks: Iterable[np.ndarray | bytes]) -> str:
    """Write `chunks` sequentially to a new file in `folder` and return its name."""
    with new_file(folder, suffix) as (name, file):
        for chunk in chunks:
            file.write(chunk)
    return name


def mapped(folder: str, name: str) -> np.ndarray:
    """Memory-map a file as read-only bytes. Non-local files are read into memory instead."""
    file_system, path = fs.FileSystem.from_uri(folder)
    if not isinstance(file_system, fs.LocalFileSystem):
        with file_system.open_input_file(f"{path}/{name}") as remote_file:
            return np.frombuffer(remote_file.read_buffer(), np.uint8)
    with open(f"{path}/{name}", "rb") as file:
        return np.frombuffer(
            mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), np.uint8
        )


def write_arrays(folder: str, suffix: str, arrays: Sequence[np.ndarray]) -> str:
    """Write 1-D unsigned integer arrays to a single little-endian file and return its name.

    The header consists of 64-bit integers: the array count, then the item size and length of each
    array. The arrays follow, each padded to a multiple of eight bytes.
    """
    header = [
        len(arrays),
        *(size for array in arrays for size in (array.itemsize, len(array))),
    ]
    chunks = [np.array(header, "<u8")]
    for array in arrays:
        chunks += [
            np.ascontiguousarray(array, f"<u{array.itemsize}"),
            bytes(-array.nbytes % 8),
        ]
    return write_file(folder, suffix, chunks)


def mmap_arrays(folder: str, name: str) -> list[np.ndarray]:
    """Return the arrays written by `write_arrays` as views of the memory-mapped file."""
    data = mapped(folder, name)
    offset = 8 + 16 * int(data[:8].view("<u8")[0])
    arrays = []
    for item_size, length in data[8:offset].view("<u8").reshape(-1, 2).tolist():
        arrays.append(np.frombuffer(data, f"<u{item_size}", length, offset))
        offset += (item_size * length + 7) // 8 * 8
    return arrays
