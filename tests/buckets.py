"""Test helper for verifying that a job does not read or write unrelated store partitions."""

from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import functions as F

from hearthcast.sources.store import TableStore


@contextmanager
def only_bucket_of(store: TableStore, table: str, condition: str):
    """Temporarily corrupt all buckets except the matching row's and assert none is written to."""
    (target_file,) = (
        store.read(table).filter(condition).select(F.input_file_name()).first()
    )

    def list_other_bucket_files() -> set[Path]:
        files = Path(store.root).glob("**/bucket=*/*.parquet")
        return {
            path for path in files if path.parent.name != Path(target_file).parent.name
        }

    original_contents = {path: path.read_bytes() for path in list_other_bucket_files()}
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"damage made up for the test")
    yield
    assert list_other_bucket_files() == set(original_contents)
    for path, content in original_contents.items():
        path.write_bytes(content)
