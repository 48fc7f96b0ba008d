"""Distances between the features of ended and live contracts, on made-up rows."""

from incumbency.plans.drift import drift


def test_shift_of_numbers_and_texts(spark):
    ended = [(False, 1.0, 5.0, "a", None), (False, 2.0, 5.0, "a", "x"), (False, 3.0, None, "b", "x"), (False, 4.0, 5.0, None, "x")]
    live = [(True, 3.0, 5.0, "b", None), (True, 9.0, 5.0, "c", None)]
    schema = "live boolean, moved double, same double, word string, gone string"
    rows = spark.createDataFrame(ended + live, schema)
    got = {r.feature: (r.train_null, r.watch_null, r["shift"]) for r in drift(rows, ["moved", "same"], ["word", "gone"]).collect()}
    # up to 2.0 lie half of the ended contracts and no live one; a: 2/3 and 0, b: 1/3 and 1/2, c: 0 and 1/2
    assert got == {"moved": (0, 0, 0.5), "same": (0.25, 0, 0), "word": (0.25, 0, got["word"][2]), "gone": (0.25, 1, None)}
    assert abs(got["word"][2] - 2 / 3) < 1e-12
