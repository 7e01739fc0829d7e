"""Runs of a stream that take what has arrived, write it to a table and stop.

Spark numbers the micro-batches of each stream from 0. In a table that others
write to as well, a micro-batch therefore gets an id of the table's own, which
is remembered under the stream's id: repeating it after a stop replaces its own
rows and no others.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame

from tessera.storage import AppendTable


def consume_available(stream: DataFrame, table: AppendTable, checkpoint_dir: str, write: Callable[[DataFrame, int], None], output_mode: str = "append") -> None:
    """Call ``write(rows, batch id in the table)`` for each micro-batch of what is there now.

    ``checkpoint_dir`` keeps the progress; a later run with it goes on where this one stopped.
    """

    def each(rows: DataFrame, number: int) -> None:
        stream_id = json.loads(rows.sparkSession.read.text(f"{checkpoint_dir.rstrip('/')}/metadata").first()[0])["id"]
        write(rows, table.id_for(f"{stream_id}.{number}"))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    writer.trigger(availableNow=True).start().awaitTermination()
