"""Send ordered batches to an outside service through a caller's function."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.shipping import ship_module
from quire.operators.enrich import WAITS

#: An error that names one of these may pass.
PASSING = ("429", "500", "502", "503", "504", "conflict_error")

OUTCOME = "note_id long, batch_no int, status string, tries int, waited int, error string"


def _deliver(send, wait):
    def attempt(row) -> tuple[str, int, int, str | None]:
        waited = 0
        for tries in range(1, len(WAITS) + 2):
            try:
                send(int(row.note_id), int(row.batch_no), row.payload, tries)
                return "sent", tries, waited, None
            except Exception as e:
                error = str(e)
            if tries > len(WAITS) or not any(p in error for p in PASSING):
                return "failed", tries, waited, error
            wait(WAITS[tries - 1])
            waited += WAITS[tries - 1]

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        failed = None  # a partition holds a note's batches in order
        for part in parts:
            out = []
            for row in part.itertuples():
                outcome = ("not_sent", 0, 0, None) if row.note_id == failed else attempt(row)
                if outcome[0] == "failed":
                    failed = row.note_id
                out.append((row.note_id, row.batch_no, *outcome))
            yield pd.DataFrame(out, columns=["note_id", "batch_no", "status", "tries", "waited", "error"])
    return run


def deliver_batches(batches: DataFrame, send: Callable[[int, int, str, int], None], record: DataFrame | None = None,
                    wait: Callable[[float], None] = time.sleep) -> DataFrame:
    """Send each note's batches in order and say what became of each: status, tries, waited, error.

    ``send`` gets the note, the batch's number, its payload and the number of the try, and raises an error if it
    fails. Errors that may pass are tried again after growing waits. After a failed batch, the note's later ones are
    not sent; other notes go on. ``record`` holds earlier outcomes: batches sent then are left out. Save the
    result before reading it twice, as every evaluation sends. If an executor is lost while sending, its
    batches are sent again: note and number let the receiver know them.
    """
    if record is not None:
        batches = batches.join(record.filter("status = 'sent'").select("note_id", "batch_no"), ["note_id", "batch_no"], "left_anti")
    parts = int(batches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = batches.select("note_id", "batch_no", "payload").repartition(parts, "note_id").sortWithinPartitions("note_id", "batch_no")
    return ordered.mapInPandas(_deliver(send, wait), OUTCOME)


ship_module(__name__)
