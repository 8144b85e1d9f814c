"""Tables are compared by a checksum of their rows, without moving them."""

from registrolake.operators.relational import rows_checksum


def test_equal_rows_and_no_others_have_equal_checksums(spark):
    def checksum(*rows):
        return rows_checksum(spark.createDataFrame(list(rows), "a string, b string, n int"))

    rows = [("x", None, 1), ("x", None, 1), (None, "y", None), ("", "z", 0)]
    assert checksum(*rows) == checksum(*reversed(rows))
    assert checksum() == checksum()
    for other in ([("x", None, 1), *rows[2:]], [("x", None, 1), *rows[2:], rows[2]],
                  [(None, "x", 1), *rows[1:]], [*rows[:3], (None, "z", 0)],
                  [*rows[:2], (None, "z", None), ("", "y", 0)]):
        assert checksum(*other) != checksum(*rows)
