"""Streaming test helpers that simulate incremental file arrival and a crash before commit."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from forecourt.sources.tables import table_path


def deliveries(source_dir, feed_dir, name):
    """Write a table to ``feed_dir`` as two files of shuffled rows, yielding after each."""
    table = pq.read_table(table_path(source_dir, name))
    table_dir = Path(table_path(feed_dir, name))
    table_dir.mkdir(parents=True)
    for part_no, row_indices in enumerate(
        np.array_split(np.random.default_rng(0).permutation(len(table)), 2)
    ):
        pq.write_table(table.take(row_indices), table_dir / f"part-{part_no}.parquet")
        yield part_no


def delete_last_commit(store):
    """Delete the latest commit log entry to simulate a crash between writing a batch and committing it."""
    commits_dir = next(Path(store.root).glob("progress/*/commits"))
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()
