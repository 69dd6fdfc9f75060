"""References from a caller's dictionary, and phrases that tell authors apart. All texts are made up for the tests."""

import random

from quire.operators import corpus as C


def test_references_come_from_the_callers_dictionary(spark):
    books = [("aldor", "ALD"), ("2 aldor", "2AL"), ("song of reeds", "SOR", "reeds"), *((f"filler{i}", f"F{i}") for i in range(10_000))]
    texts = {1: "see Aldor 3 and then 2 Aldor 4", 2: "Reeds. 7, later Song of Reeds\n 12", 3: "filler9999 5; aldor 1", 4: "aldor three, 12 aldor 5x",
             5: "Baldor 3", 6: "", 7: None, 8: "orrin 3", 9: "ald 1 ald 2", 10: "2 aldor 2 aldor 6"}
    df = spark.createDataFrame(list(texts.items()), "note_id long, text string")
    got = {r.note_id: r.code for r in C.resolve_references(df, books=books).collect()}
    assert got == {1: "2AL-4", 2: "SOR-12", 3: "F9999-5", 4: "UNKNOWN-0", 5: "UNKNOWN-0", 6: "UNKNOWN-0", 7: "UNKNOWN-0", 8: "UNKNOWN-0",
                   9: "ALD-1", 10: "2AL-2"}
