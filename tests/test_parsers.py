"""Landing-line parsers: every line is either a typed row or quarantined.

The lines below are made up for the tests, including the broken ones.
"""

from __future__ import annotations

from tabmine.sources import lines as L

BOM = "﻿"


def _lines(spark, texts):
    return spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)],
                                 "path string, line_no bigint, line string")


def _valid(df):
    return {r.line_no: r for r in df.filter("valid").collect()}


def test_transactions(spark):
    texts = [BOM + "c1,t1,2024-01-31,10.50", " c2 , t2 ,2024-02-29,-3\r", "c3,t3,2023-02-29,1",
             "c4,t4,2024-01-01,n/a", "", "# comment", "c5,,2024-01-01,1", "c6,t6,2024-1-01,1",
             "c7,t7,2024-01-01,1,extra"]
    got = _valid(L.transaction_lines(_lines(spark, texts)))
    assert set(got) == {1, 2}
    assert got[1].customer_id == "c1" and got[1].amount == 10.5
    assert got[2].customer_id == "c2" and got[2].txn_id == "t2" and got[2].amount == -3.0


def test_ratings(spark):
    texts = ["1 2 4.5", "1,2,3", "1\t2\t3.5\r", "  1 , 2 , 0.5 ", "1 2", "1 2 x",
             "99999999999999999999 2 1", "", BOM + "7 8 2"]
    got = _valid(L.rating_lines(_lines(spark, texts)))
    assert set(got) == {1, 2, 3, 4, 9}
    assert (got[9].user_id, got[9].item_id, got[9].rating) == (7, 8, 2.0)


def test_adjacency(spark):
    texts = ["1,2 3 4", "1 2,3,4", "5\t6,7", "8", "9 x", "", "10 10 11 11"]
    got = _valid(L.adjacency_lines(_lines(spark, texts)))
    assert set(got) == {1, 2, 3, 4, 7}
    assert list(got[2].friends) == [2, 3, 4] and list(got[4].friends) == []
    assert list(got[7].friends) == [10, 11, 11]


def test_libsvm(spark):
    texts = ["1 1:0.5 3:1.5e-05", "+1 2:1", "-1", "0 3:1 2:1", "0 2:1 2:1", "0 0:1",
             "1 1=2", "x 1:1", "1.0 5:-2.5  "]
    got = _valid(L.libsvm_lines(_lines(spark, texts)))
    assert set(got) == {1, 2, 3, 9}
    assert list(got[1].indices) == [0, 2] and list(got[1].vals) == [0.5, 1.5e-05]
    assert got[2].label == 1.0 and got[3].label == -1.0 and list(got[3].indices) == []


def test_labeled_vectors(spark):
    texts = ["3.0,1 2 3", "-1,0.5", "1 2 3", "1,", "x,1 2", "2,1  2"]
    got = _valid(L.labeled_vector_lines(_lines(spark, texts)))
    assert set(got) == {1, 2, 6}
    assert got[1].width == 3 and list(got[6].features) == [1.0, 2.0]


def test_categorical_and_cars(spark):
    weather = ["Sunny,Hot,High,Weak,No\r", "sunny,Hot,High,Weak, No", "Sunny,Hot,High,Weak",
               "Sunny,,High,Weak,No"]
    got = _valid(L.categorical_lines(_lines(spark, weather)))
    assert set(got) == {1, 2} and got[2].outlook == "sunny" and got[2].play == " No"
    cars = ["Price,Age,KM,FuelType,HP,MetColor,Automatic,CC,Doors,Weight",
            "9000,40,60000,Diesel,90,1,0,2000,3,1100", "9000,40,60000,Electric,90,1,0,2000,3,1100",
            "9000,40,60000,CNG,90,1,0,2000,3", "9000,40,x,Petrol,90,1,0,2000,3,1100"]
    parsed = L.car_lines(_lines(spark, cars))
    assert parsed.count() == 4
    got = _valid(parsed)
    assert set(got) == {2} and (got[2].fuel_cng, got[2].fuel_diesel) == (0.0, 1.0)
