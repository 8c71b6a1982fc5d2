"""Union by name after dropping empty frames, on frames built here."""

from lakeload.operators.union import union_non_empty


def test_empty_frames_of_other_shapes_are_dropped(spark):
    empty = spark.createDataFrame([], "x int")
    a = spark.createDataFrame([(1, "a"), (2, None)], "k bigint, v string")
    b = spark.createDataFrame([("c", 3), ("c", 3)], "v string, k bigint")
    out = union_non_empty([empty, a, b])
    assert out.columns == ["k", "v"]
    assert sorted(tuple(r) for r in out.collect()) == sorted([(1, "a"), (2, None), (3, "c"), (3, "c")], key=str)


def test_all_empty_returns_the_first_frame(spark):
    first = spark.createDataFrame([], "x int")
    second = spark.createDataFrame([], "y string")
    out = union_non_empty([first, second])
    assert out.columns == ["x"] and out.count() == 0


def test_frames_of_one_shape_union_without_probing(spark):
    a = spark.createDataFrame([(1,)], "k int")
    empty = spark.createDataFrame([], "k int")
    assert sorted(r.k for r in union_non_empty([empty, a, a]).collect()) == [1, 1]
