"""Count game events per login and event type as log files land.

The landing folder is read as a stream of whole files. A file may be delivered
again, perhaps corrected: Spark keeps what each file name has counted so far,
and a later delivery takes that back before it adds its own. A micro-batch
stores only the changes; the counts are their sums. Progress and state live in
the checkpoint, so a restart neither loses a file nor counts one twice.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.sources.delimited import relative_to
from tessera.sources.json_arrays import elements, members
from tessera.storage import AppendTable, TableStore
from tessera.streaming import ANY_AGE
from tessera.streaming.available import consume_available

_CHANGES = "user_login string, user_event string, events bigint"


def count_events(body: str | None) -> Counter:
    """Events of one log file per (user_login, user_event); a body that is not a JSON array has none."""
    found = [m for m in map(members, elements(body) or []) if m is not None]
    return Counter(tuple(m.get(name, (None, None))[1] for name in ("user_login", "user_event")) for m in found)


def _recount(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the latest delivery of one file changes."""
    delivery, stored = state.get if state.exists else (None, "[]")
    latest = None
    for frame in frames:
        for row in frame.itertuples(index=False):
            if delivery is None or row.delivery > delivery:
                delivery, latest = row.delivery, row
    if latest is not None:
        counts, before = count_events(latest.body), {(login, event): n for login, event, n in json.loads(stored)}
        state.update((delivery, json.dumps([[*pair, n] for pair, n in counts.items()])))
        changes = [(*pair, counts[pair] - before.get(pair, 0)) for pair in counts.keys() | before.keys()]
        yield pd.DataFrame([c for c in changes if c[2]], columns=["user_login", "user_event", "events"]).astype({"events": "int64"})


def run_event_count_stream(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    checkpoint_dir: str,
    name: str = "game_event_counts",
    max_files_per_trigger: int | None = None,
    deliveries: bool = False,
) -> DataFrame:
    """Consume every landed log file available now and return the current counts.

    With ``deliveries``, each folder in ``landing_dir`` is one delivery. Of files
    with the same path in several, the one in the folder whose name sorts last
    counts, in whatever order they arrive.
    """
    reader = spark.readStream.option("maxFileAge", ANY_AGE).format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = relative_to(F.col("_metadata.file_path"), landing_dir)
    delivery = F.substring_index(path, "/", 1) if deliveries else F.lit("")
    file_name = F.regexp_replace(path, "^[^/]*/", "") if deliveries else path
    files = reader.load(landing_dir).select(file_name.alias("file_name"), delivery.alias("delivery"), F.col("value").alias("body"))
    changes = files.groupBy("file_name").applyInPandasWithState(
        _recount, _CHANGES, "delivery string, counts string", "append", GroupStateTimeout.NoTimeout
    )
    table = AppendTable(spark, store.path(name))

    def write(rows: DataFrame, batch_id: int) -> None:
        table.write_batch(batch_id, rows.groupBy("user_login", "user_event").agg(F.sum("events").alias("events")))

    consume_available(changes, table, checkpoint_dir, write)
    stored = table.read(_CHANGES)
    if stored is None:
        return spark.createDataFrame([], _CHANGES)
    return stored.groupBy("user_login", "user_event").agg(F.sum("events").alias("events")).filter("events > 0")
